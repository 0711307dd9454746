"""A user table kept as a base and the net changes of each batch since.

Layout under ``root``, every folder named by the attempt that wrote it:

* ``bases/`` - the whole table as it was at some commit;
* ``changes/`` - the keys that a batch changed: the new row, or a mark that it is gone;
* ``taken/`` - partition and offset of each log record that a batch took in;
* ``errors/`` - invalid events that a batch set aside;
* ``totals/`` - running totals by key, of each batch those that it changed;
* ``topic/`` - records that a batch published;
* ``metrics/`` - one row per attempted batch;
* ``commits/`` - the ledger, and which of the folders make up the table.

A batch reads the rows of the keys it touches and writes only those it changes.
A read takes each key's newest change, else its row in the base. From time to
time the changes are folded into a new base. As commits decide what counts, a
batch or a compaction that stops at any step is run again from the start.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide import spec
from rowtide.operators import apply as A
from rowtide.sinks.topic import write_topic
from rowtide.sinks.commits import CommitLog, new_attempt, offset_ranges, overlap

METRICS_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("apply_ms", T.LongType()),
    T.StructField("commit_ms", T.LongType()),
    T.StructField("total_ms", T.LongType()),
    T.StructField("sql_retries", T.IntegerType()),
    T.StructField("commit_retries", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
])


def _read(spark: SparkSession, path: str, schema: T.StructType | str, nested: bool = True) -> DataFrame:
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", nested).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class TableStore:
    """One target table, its commit ledger and its side tables.

    ``start`` is the first base; it stays where it is. After ``compact_after``
    batches the store compacts itself.
    """

    def __init__(self, spark: SparkSession, root: str, start: DataFrame, compact_after: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start = start
        self.compact_after = compact_after
        self.commits = CommitLog(spark, f"{self.root}/commits")
        self._made: set[str] = set()  # folders written by this object

    def _new_folder(self, kind: str, attempt: str) -> str:
        folder = f"{self.root}/{kind}/{attempt}"
        self._made.add(folder)
        return folder

    # -- reading ---------------------------------------------------------------

    def ledger(self) -> DataFrame:
        """One row per committed batch."""
        return self.commits.ledger()

    def metrics(self) -> DataFrame:
        """One row per attempted batch, failed ones included."""
        return _read(self.spark, f"{self.root}/metrics", METRICS_SCHEMA)

    def errors(self, schema: T.StructType) -> DataFrame:
        """Invalid events set aside by committed batches."""
        noted = _read(self.spark, f"{self.root}/errors", T.StructType([*schema.fields, T.StructField("attempt", T.StringType())]))
        return noted.join(self.ledger().select("attempt"), "attempt", "left_semi").select(*schema.names)

    def published(self, columns: str) -> DataFrame:
        """Records published by committed batches: ``columns`` and their place in the topic."""
        noted = _read(self.spark, f"{self.root}/topic", f"{columns}, log_offset bigint, attempt string, log_partition int", nested=False)
        return noted.join(self.ledger().select("attempt"), "attempt", "left_semi").drop("attempt")

    def totals(self, columns: str) -> DataFrame:
        """The running totals: ``key`` and ``counts``, of the types in ``columns``."""
        parts = self.commits.latest().get("totals")
        return self._newest_totals(parts) if parts else self.spark.createDataFrame([], columns)

    def _newest_totals(self, parts: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*[f"{self.root}/totals/{p}" for p in parts])
        return rows.groupBy("key").agg(F.max_by("counts", "version").alias("counts"))

    def is_committed(self, query_id: str, batch_id: int) -> bool:
        return self.commits.has(query_id, batch_id)

    def committed_version(self) -> int:
        return self.commits.latest()["version"]

    def _table(self, state: dict) -> DataFrame:
        base = self.spark.read.parquet(f"{self.root}/bases/{state['base']}") if state.get("base") else self.start
        base = base.select(*spec.TARGET_COLUMNS)
        if not state.get("changes"):
            return base
        changes = self.spark.read.parquet(*[f"{self.root}/changes/{c}" for c in state["changes"]])
        row = F.struct(*spec.TARGET_COLUMNS[1:], "gone")
        newest = changes.groupBy("user_id").agg(F.max_by(row, "version").alias("row"))
        same = base.join(newest, "user_id", "left_anti")
        return same.unionByName(newest.where(~F.col("row.gone")).select("user_id", *[f"row.{c}" for c in spec.TARGET_COLUMNS[1:]]))

    def current(self) -> DataFrame:
        """The table as of the last commit. Read it again after a compaction, which removes the files of before."""
        return self._table(self.commits.latest())

    # -- writing ----------------------------------------------------------------

    def not_taken(self, records: DataFrame) -> DataFrame:
        """``records`` without those that a committed batch took in before.

        Each batch has noted which offsets it saw in each partition. Usually none
        of them overlap with those at hand, and no noted record is read.
        """
        ranges = offset_ranges(records)
        older = [note["attempt"] for note in (self.commits.latest().get("taken") or []) if overlap(ranges, note["ranges"])]
        if not older:
            return records
        seen = self.spark.read.parquet(*[f"{self.root}/taken/{a}" for a in older])
        return records.join(seen, ["log_partition", "log_offset"], "left_anti")

    def apply_batch(
        self,
        query_id: str,
        batch_id: int,
        changes: DataFrame | None,
        records: int,
        taken: DataFrame | None = None,
        errors: DataFrame | None = None,
        totals: DataFrame | None = None,
        published: DataFrame | None = None,
    ) -> int | None:
        """Commit one batch of valid change rows, with the records it took in and its errors.

        ``changes`` may be None for a batch that only sets errors aside. Returns the
        milliseconds that the commit itself took, or None if the batch was committed before.
        """
        rows = None if changes is None else A.changed_rows(self.current(), changes)
        return self.write_batch(query_id, batch_id, rows, records, taken, errors, totals, published)

    def write_batch(
        self, query_id, batch_id, rows: DataFrame | None, records, taken=None, errors=None, totals=None, published=None
    ) -> int | None:
        """Like ``apply_batch``, for changed rows that are known: the table's columns and ``gone``.

        ``totals`` (``key``, ``counts``) replace those of their keys, ``published`` are records for the topic.
        """
        if self.is_committed(query_id, batch_id):
            return None
        attempt, last = new_attempt(query_id, batch_id), self.commits.latest()
        state = {key: last.get(key) for key in ("base", "changes", "taken", "totals")}
        if rows is not None:
            numbered = rows.withColumn("version", F.lit(last["version"] + 1).cast("bigint"))
            numbered.write.parquet(self._new_folder("changes", attempt))
            state["changes"] = [*(state["changes"] or []), attempt]
        if taken is not None:
            places = taken.select("log_partition", "log_offset")
            places.sort("log_partition", "log_offset").write.parquet(self._new_folder("taken", attempt))
            state["taken"] = [*(state["taken"] or []), {"attempt": attempt, "ranges": offset_ranges(places), "batches": 1}]
        if errors is not None:
            errors.withColumn("attempt", F.lit(attempt)).write.parquet(self._new_folder("errors", attempt))
        if totals is not None:
            totals.withColumn("version", F.lit(last["version"] + 1).cast("bigint")).write.parquet(self._new_folder("totals", attempt))
            state["totals"] = [*(state["totals"] or []), attempt]
        if published is not None:
            write_topic(published, path=f"{self.root}/topic/attempt={attempt}", columns=published.columns)
        written = time.monotonic()
        self.commits.add(state, query_id, int(batch_id), records=int(records), attempt=attempt)
        took = int((time.monotonic() - written) * 1000)
        if len(state["changes"] or []) >= self.compact_after:
            self.compact()
        return took

    def compact(self) -> None:
        """Fold the stored changes into a new base.

        The old base and changes stay readable until the new base is committed.
        Then those that this object has written are removed; what an earlier run
        has left is named in the commit as ``replaced`` and up to the operator.
        """
        last, attempt = self.commits.latest(), new_attempt(None, None)
        if not last.get("changes"):
            return
        self._table(last).write.parquet(self._new_folder("bases", attempt))
        replaced = [f"{self.root}/changes/{c}" for c in last["changes"]]
        if last.get("base"):
            replaced.append(f"{self.root}/bases/{last['base']}")
        taken = last.get("taken") or []
        single = [note for note in taken if note["batches"] == 1]
        if len(single) > 1:  # one folder for the batches since the last compaction
            ranges: dict[str, list[int]] = {}
            for note in single:
                for p, (a, b) in note["ranges"].items():
                    low, high = ranges.get(p, (a, b))
                    ranges[p] = [min(a, low), max(b, high)]
            paths = [f"{self.root}/taken/{note['attempt']}" for note in single]
            self.spark.read.parquet(*paths).sort("log_partition", "log_offset").write.parquet(self._new_folder("taken", attempt))
            taken = [*[n for n in taken if n["batches"] > 1], {"attempt": attempt, "ranges": ranges, "batches": len(single)}]
            replaced += paths
        totals = last.get("totals") or []
        if len(totals) > 1:
            merged = self._newest_totals(totals).withColumn("version", F.lit(last["version"]).cast("bigint"))
            merged.write.parquet(self._new_folder("totals", attempt))
            replaced += [f"{self.root}/totals/{t}" for t in totals]
            totals = [attempt]
        self.commits.add({"base": attempt, "changes": [], "taken": taken, "totals": totals, "replaced": [p for p in replaced if p not in self._made]})
        for folder in self._made.intersection(replaced):
            self.commits.remove(folder)
            self._made.remove(folder)

    def record_metrics(self, row: dict) -> None:
        """Keep the metrics row of an attempted batch."""
        values = [tuple(row.get(f.name) for f in METRICS_SCHEMA.fields)]
        self.spark.createDataFrame(values, METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/metrics")
