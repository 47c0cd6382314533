"""Keyed upserts into a Parquet table without a transactional table format.

The table is partitioned by a bucket of its key: a hash, or whatever the caller
names, such as a run of offsets, so that new records leave old files alone.  A
batch rewrites only the buckets it touches: it reads their current rows, keeps the newest row per
key from old and new together, and replaces those buckets with dynamic
partition overwrite.  The merged rows are checkpointed first, so the job
never reads files it is about to replace, and a retried or replayed batch
produces the same buckets again (idempotent).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
# Merge number that last wrote a row: 1 for the first merge into a table.
VERSION = "_version"
DEFAULT_BUCKETS = 64
NOTHING_STORED = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no file of it yet; other faults are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_STORED:
            raise
        return None


def _newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    cols = [c for c in df.columns]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), F.struct(*order)).alias("_r")
    )
    return best.select(*keys, "_r.*").select(*cols)


def upsert_by_key(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: Sequence[str],
    order: str,
    bucket: Column | None = None,
) -> None:
    """Merge ``batch`` into the table at ``path``: per key, the row with the largest ``order`` wins.

    On equal ``order`` the incoming row wins.  Every row carries ``_version``,
    the number of the merge that last wrote it, so the table records which
    merge each current row came from.  ``bucket`` is an integer that depends on
    the keys alone and stays the same in every merge; by default a hash of them.
    """
    keys = list(keys)
    if bucket is None:
        bucket = F.pmod(F.xxhash64(*keys), F.lit(DEFAULT_BUCKETS))
    stored = stored_rows(spark, path)
    version = 1 if stored is None else (stored.agg(F.max(VERSION)).first()[0] or 0) + 1
    incoming = (
        batch.withColumn(BUCKET, bucket)
        .withColumn(VERSION, F.lit(version).cast("bigint"))
        .withColumn("_incoming", F.lit(1))
    )
    if stored is not None:
        touched = incoming.select(BUCKET).distinct()
        old = stored.join(touched, BUCKET, "left_semi").withColumn("_incoming", F.lit(0))
        candidates = old.unionByName(incoming.select(*old.columns))
    else:
        candidates = incoming
    merged = _newest_per_key(candidates, keys, [order, "_incoming"]).drop("_incoming")
    merged = merged.checkpoint()
    (
        merged.hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
