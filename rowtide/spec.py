"""Fixed facts about the user table and its change events.

These values define the target table and the change envelope that the
producers emit; results depend on them, so they are kept together here.
"""

# Change operations of the envelope: create, update, delete (case-sensitive).
OP_CREATE = "c"
OP_UPDATE = "u"
OP_DELETE = "d"
OPS = (OP_CREATE, OP_UPDATE, OP_DELETE)

# Derived tag written to every row: this prefix followed by the user key.
TAG_PREFIX = "ENRICHED-"

# Column limits of the target table (VARCHAR(64) key, VARCHAR(255) name).
MAX_KEY_CHARS = 64
MAX_NAME_CHARS = 255

# Fields the event schema knows: envelope fields and image fields.
ENVELOPE_FIELDS = ("op", "before", "after", "timestamp")
IMAGE_FIELDS = ("userId", "name", "createdTimestamp", "lastModifiedTimestamp")

# Partitions of the change topic.
TOPIC_PARTITIONS = 12

# Event-time disorder the stream declares, in milliseconds.
WATERMARK_DELAY_MS = 5000

# Streaming commit interval.
TRIGGER_INTERVAL = "60 seconds"

# Retry policy of the SQL sink: attempts, first wait in seconds, doubling.
RETRY_ATTEMPTS = 5
RETRY_FIRST_WAIT_S = 0.5

# Error reasons, in the order they are tested.
MALFORMED = "malformed"
UNKNOWN_OP = "unknown_op"
NO_KEY = "no_key"
BAD_TIMESTAMP = "bad_timestamp"
CONSTRAINT = "constraint"
LOOKUP_MISS = "lookup_miss"
BLOCKED = "blocked"

# Columns of the target table, in table order.
TARGET_COLUMNS = (
    "user_id",
    "name",
    "enriched_data",
    "created_timestamp",
    "last_modified_timestamp",
)

TARGET_DDL = (
    "user_id STRING NOT NULL, name STRING NOT NULL, enriched_data STRING NOT NULL, "
    "created_timestamp TIMESTAMP NOT NULL, last_modified_timestamp TIMESTAMP NOT NULL"
)
