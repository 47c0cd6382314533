"""Evaluate expensive expressions once per row, whatever filters come later.

Catalyst pushes a filter below the projection that defines the column it
tests, substituting the column's whole expression into the filter.  For an
expensive expression (a JSON parse, a regex feeding calendar arithmetic)
that evaluates it twice, and a chain of such columns multiplies the copies.
Columns produced by a generator are not substituted, so ``evaluate_once``
emits the expensive columns through ``inline`` of a one-element array; the
input columns pass through unchanged, and filters on them still reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, computed: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: every column of ``df``) plus ``computed``, each evaluated once per row."""
    keep = df.columns if keep is None else keep
    packed = F.struct(*[e.alias(n) for n, e in computed.items()])
    return df.select(*[F.col(c) for c in keep], F.inline(F.array(packed)))
