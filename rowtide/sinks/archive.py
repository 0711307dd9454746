"""A dated archive of a topic's raw records, from which the log can be replayed.

Each batch adds a folder with one part per UTC day. Commits name the folders
that count and the offsets they hold, so a record enters the archive once, also
if a batch is run again or a copy of the record comes later. Erasing people's
data rewrites only the parts that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import envelope as E
from rowtide.sinks.commits import CommitLog, new_attempt, offset_ranges, overlap
from rowtide.sources.change_log import RECORD_COLUMNS

SCHEMA = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_ts", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("erased", T.BooleanType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("day", T.DateType()),
])


class TopicArchive:
    """The archive under ``root``, and its commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = CommitLog(spark, f"{self.root}/commits")
        self._made: set[str] = set()  # attempts written by this object

    def _folder(self, attempt: str) -> str:
        return f"{self.root}/data/attempt={attempt}"

    def _read(self, notes: list[dict]) -> DataFrame:
        """The records of some committed folders, without the days that were rewritten since."""
        if not notes:
            return self.spark.createDataFrame([], SCHEMA)
        reader = self.spark.read.schema(SCHEMA).option("basePath", f"{self.root}/data")
        rows = reader.parquet(*[self._folder(note["attempt"]) for note in notes])
        for note in notes:
            if note["without"]:
                rows = rows.where(~((F.col("attempt") == note["attempt"]) & F.col("day").cast("string").isin(note["without"])))
        return rows

    def read(self) -> DataFrame:
        """All archived records once, with their UTC day and whether their payload was erased."""
        return self._read(self.commits.latest().get("folders", [])).drop("attempt")

    def _write(self, rows: DataFrame, attempt: str) -> None:
        self._made.add(attempt)
        rows.write.partitionBy("day").parquet(self._folder(attempt))

    def append(self, records: DataFrame, query_id: str, batch_id: int) -> None:
        """Archive a batch of log records as they are, each once."""
        if self.commits.has(query_id, batch_id):
            return
        ranges = offset_ranges(records)
        if not ranges:
            return
        folders = self.commits.latest().get("folders", [])
        place = ["log_partition", "log_offset"]
        older = [note for note in folders if overlap(ranges, note["ranges"])]
        fresh = records.select(*RECORD_COLUMNS).dropDuplicates(place)
        if older:
            fresh = fresh.join(self._read(older).select(*place), place, "left_anti")
        attempt = new_attempt(query_id, batch_id)
        self._write(fresh.select("*", F.lit(False).alias("erased"), E.utc_day(F.col("log_ts")).alias("day")), attempt)
        self.commits.add({"folders": [*folders, {"attempt": attempt, "ranges": ranges, "without": []}]}, query_id, int(batch_id))

    def erase(self, users: DataFrame) -> None:
        """Take the payload from every record that names one of ``users`` (user_id).

        A record names the users of its key and of both images. The days of a
        folder that hold such records are written anew, the others stay. Files
        with erased payloads are removed if this object has written them; those
        of an earlier run are listed in the commit as ``replaced``, to be removed
        by the operator.
        """
        state = self.commits.latest()
        folders = state.get("folders", [])
        archived = self._read(folders).where(~F.col("erased"))
        v = E.parse(F.col("value"))
        named = F.array_distinct(F.array("record_key", E.image(v, "before")["userId"], E.image(v, "after")["userId"]))
        place = ["attempt", "day", "log_partition", "log_offset"]
        hits = (
            archived.select(*place, F.explode(named).alias("user_id"))
            .join(users.select("user_id"), "user_id", "left_semi").select(*place).distinct()
        )
        attempt = new_attempt(None, None)
        hits.write.parquet(f"{self.root}/erased/{attempt}")
        hits = self.spark.read.parquet(f"{self.root}/erased/{attempt}")
        parts: dict[str, list[str]] = {}
        for part in hits.select("attempt", F.col("day").cast("string").alias("day")).distinct().collect():  # a row per folder and day
            parts.setdefault(part.attempt, []).append(part.day)
        if not parts:
            self.commits.remove(f"{self.root}/erased/{attempt}")
            return
        touched = F.lit(False)
        for old, days in parts.items():
            touched |= (F.col("attempt") == old) & F.col("day").cast("string").isin(days)
        marked = self._read(folders).where(touched).join(hits.withColumn("hit", F.lit(True)), place, "left")
        hit = F.col("hit").isNotNull()
        self._write(marked.select(
            "log_partition", "log_offset", "log_ts", "record_key", F.when(~hit, F.col("value")).alias("value"),
            (F.col("erased") | hit).alias("erased"), "day"), attempt)
        ranges = offset_ranges(marked)
        kept = [note | {"without": sorted({*note["without"], *parts.get(note["attempt"], [])})} for note in folders]
        replaced = [f"{self._folder(old)}/day={day}" for old, days in parts.items() for day in days]
        self.commits.add({
            "folders": [*kept, {"attempt": attempt, "ranges": ranges, "without": []}],
            "replaced": [path for path in replaced if path.split("attempt=")[1].split("/")[0] not in self._made],
        })
        self.commits.remove(f"{self.root}/erased/{attempt}")
        for old, days in parts.items():
            for day in days if old in self._made else []:
                self.commits.remove(f"{self._folder(old)}/day={day}")
