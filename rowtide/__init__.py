"""rowtide: change data capture on Spark.

Reads create / update / delete change events from a partitioned log or from
landing files, decodes and validates them, and applies them in per-key order
to a current-state table, as batch jobs or as Structured Streaming queries.
Every operator is a DataFrame-to-DataFrame function, so the same code serves
batch and streaming.
"""

__version__ = "0.1.0"
