"""Commits of a table kept in files: which data folders count, decided by one small file at a time.

A writer puts data into new folders and then writes a commit, a JSON file with a
number one higher than the last. It names every folder that belongs to the table
from then on. Folders that no commit names are left from a stopped attempt and
are never read, so a writer that is stopped at any step can simply start again.
There is one writer at a time; readers may come at any time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("query_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("attempt", T.StringType()),
])


class CommitLog:
    """The commits under one folder. A commit belongs to a batch of a query or, for upkeep, to none."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._latest: dict | None = None

    def _path(self, path: str):
        jvm_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jvm_path

    def latest(self) -> dict:
        """The last commit, or one of an empty table. Its ``batches`` holds each query's last batch."""
        if self._latest is None:
            files, folder = self._path(self.folder)
            names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
            last = max((name for name in names if name.endswith(".json")), default=None)
            if last is None:
                return {"version": 0, "batches": {}}
            self._latest = json.loads(self.spark.read.text(f"{self.folder}/{last}").first()[0])
        return self._latest

    def has(self, query_id: str, batch_id: int) -> bool:
        """Whether a batch is committed. A query's batches come in ascending order."""
        return batch_id <= self.latest()["batches"].get(query_id, -1)

    def add(self, state: dict, query_id: str | None = None, batch_id: int | None = None, **facts) -> int:
        """Commit ``state``, the folders that count from now on; return its version."""
        last = self.latest()
        batches = last["batches"] | ({} if query_id is None else {query_id: batch_id})
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        commit = {"version": last["version"] + 1, "query_id": query_id, "batch_id": batch_id, "committed_at": now} | facts | state | {"batches": batches}
        files, target = self._path(f"{self.folder}/{commit['version']:012d}.json")
        _, written = self._path(f"{self.folder}/.{uuid.uuid4().hex}")
        stream = files.create(written, False)
        stream.write(bytearray(json.dumps(commit), "utf-8"))
        stream.close()
        if files.exists(target) or not files.rename(written, target):
            raise RuntimeError(f"another writer has committed version {commit['version']}")
        self._latest = commit
        return commit["version"]

    def ledger(self) -> DataFrame:
        """One row per committed batch."""
        if not self.latest()["version"]:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).json(self.folder).where(F.col("query_id").isNotNull())

    def remove(self, folder: str) -> None:
        """Remove a data folder. Callers pass only folders that they have written themselves in this run."""
        files, path = self._path(folder)
        files.delete(path, True)


def new_attempt(query_id: str | None, batch_id: int | None) -> str:
    """A folder name for one attempt at a batch."""
    return f"{query_id or 'upkeep'}-{batch_id or 0}-{uuid.uuid4().hex[:12]}"


def offset_ranges(records: DataFrame) -> dict[str, list[int]]:
    """The first and last offset at hand in each log partition."""
    found = records.groupBy("log_partition").agg(F.min("log_offset").alias("a"), F.max("log_offset").alias("b"))
    return {str(r.log_partition): [r.a, r.b] for r in found.collect()}  # a row per partition of the topic


def overlap(ranges: dict[str, list[int]], others: dict[str, list[int]]) -> bool:
    """Whether two sets of offset ranges can share a record."""
    return any(p in others and a <= others[p][1] and b >= others[p][0] for p, (a, b) in ranges.items())
