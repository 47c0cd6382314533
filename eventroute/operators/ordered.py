"""Ordered and ranked operations that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(x)`` sorts a whole group inside
one task.  When one topic partition, host or cell holds a third of all rows,
that task holds a third of the data.  The helpers here split every group into
ordered slices (by a coarse bucket of the ordering column, or by a salt),
work per slice, and stitch the slices together through a small per-slice
summary, so no task ever sees more than one slice.

The summaries are joined back with a plain join: they come out of an
aggregation, so adaptive execution knows their real size once computed and
broadcasts them when small.  A size check before the join would compute the
whole input once more just to count the summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Default number of salt values used to spread one group over several tasks.
DEFAULT_SALTS = 16


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    slice_of: Column,
    carry: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``previous_<c>`` for each ``carry`` column: the value on the row just before.

    Rows are ordered by ``order`` within ``group``; ``slice_of`` is a coarse,
    order-preserving bucket of ``order`` (for example ``offset div 1e6`` or the
    day of a timestamp).  Each slice is windowed on its own; the first row of a
    slice takes the last row of the nearest earlier non-empty slice, found on a
    one-row-per-slice summary.  Ties in ``order`` are kept in an arbitrary but
    fixed order.
    """
    g = list(group)
    carry = list(carry)
    sliced = df.withColumn("_slice", slice_of)
    within = Window.partitionBy(*g, "_slice").orderBy(order)
    packed = F.struct(*[F.col(c) for c in carry])
    sliced = sliced.withColumn("_prev_in_slice", F.lag(packed).over(within))

    last_per_slice = sliced.groupBy(*g, "_slice").agg(
        F.max_by(packed, F.col(order)).alias("_last")
    )
    across = Window.partitionBy(*g).orderBy("_slice")
    boundary = last_per_slice.select(
        *g, "_slice", F.lag("_last").over(across).alias("_prev_slice_last")
    )
    joined = sliced.join(boundary, [*g, "_slice"], "left")
    prev = F.coalesce(F.col("_prev_in_slice"), F.col("_prev_slice_last"))
    out = joined
    for c in carry:
        out = out.withColumn(prefix + c, prev.getField(c))
    return out.drop("_slice", "_prev_in_slice", "_prev_slice_last")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salts: int = DEFAULT_SALTS,
    salt_by: Column | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their 1-based rank.

    Two rounds: rows are first ranked inside (group, salt) slices, keeping at
    most ``k`` per slice, then the survivors (at most ``k * salts`` per group)
    are ranked per group.  ``order`` must be a total order for ranks to be
    repeatable.  ``salt_by`` picks the salt (default: a hash of the whole row).
    """
    g = list(group)
    salt = salt_by if salt_by is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salts)))
    first = Window.partitionBy(*g, "_salt").orderBy(*order)
    survivors = (
        salted.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k).drop("_r", "_salt")
    )
    final = Window.partitionBy(*g).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(final)).filter(
        F.col(rank_col) <= k
    )


def with_running_max(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    slice_of: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows up to this one in ``order``, ties included.

    Same slicing as ``with_previous``: a running maximum per slice, combined
    with the maximum of every earlier slice taken from a per-slice summary.
    NULL values are ignored.
    """
    g = list(group)
    sliced = df.withColumn("_slice", slice_of)
    upto = (
        Window.partitionBy(*g, "_slice")
        .orderBy(order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sliced = sliced.withColumn("_in_slice", F.max(value).over(upto))
    per_slice = sliced.groupBy(*g, "_slice").agg(F.max(value).alias("_slice_max"))
    earlier = (
        Window.partitionBy(*g).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = per_slice.select(*g, "_slice", F.max("_slice_max").over(earlier).alias("_before"))
    joined = sliced.join(carried, [*g, "_slice"], "left")
    return joined.withColumn(out, F.greatest("_in_slice", "_before")).drop(
        "_slice", "_in_slice", "_before"
    )
