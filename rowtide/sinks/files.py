"""Side tables written as Parquet: error, audit, history and staging tables.

Tables that last from run to run are only ever added to. A rerun adds its batches
once more, and readers take the newest rows of each batch.
Tables that grow batch by batch are partitioned by their batch columns and
written with dynamic partition overwrite, so writing a batch again (a rerun)
replaces that batch's rows instead of adding a second copy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_by_batch(rows: DataFrame, path: str, batch_columns: Sequence[str]) -> None:
    """Append ``rows`` to the table at ``path``, replacing any earlier rows of the same batches."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*batch_columns)
        .parquet(path)
    )


def append_batches(rows: DataFrame, path: str) -> None:
    """Add this run's rows to the lasting table at ``path``."""
    now = dt.datetime.now(dt.timezone.utc)
    rows.withColumn("written_at", F.lit(now)).write.mode("append").parquet(path)


def newest_batches(spark: SparkSession, path: str, batch_columns: Sequence[str]) -> DataFrame:
    """The rows of a lasting table, for each batch those of the last run that wrote it."""
    rows, keys = spark.read.parquet(path), list(batch_columns)
    newest = rows.groupBy(*keys).agg(F.max("written_at").alias("written_at"))
    return rows.join(newest, [*keys, "written_at"], "left_semi").drop("written_at")


def write_new_table(rows: DataFrame, path: str) -> None:
    """Write a table to a folder that must not exist yet (never over a table being read)."""
    rows.write.mode("errorifexists").parquet(path)


def replace_table(rows: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` (a staging table, say)."""
    rows.write.mode("overwrite").parquet(path)
