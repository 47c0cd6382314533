"""Inputs shared by the named jobs: routed topic records over a base folder of tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.operators import envelope as E
from eventroute.operators.mapping import current_mapping
from eventroute.operators.spread import spread
from eventroute.session import prepare_session
from eventroute.sources import tables as T


def mapping_now(spark: SparkSession, base: str) -> DataFrame:
    """The current destination mapping read from the base folder's mapping cells."""
    return current_mapping(T.mapping_cells(spark, base))


def parsed_positions(spark: SparkSession, base: str) -> DataFrame:
    """One parsed row per distinct topic position."""
    prepare_session(spark)
    return E.parse_messages(E.distinct_positions(T.topic_messages(spark, base)))


def flattened_positions(spark: SparkSession, base: str) -> DataFrame:
    """One flattened row per distinct topic position (``flat`` NULL when not flattenable)."""
    return E.flatten_envelopes(parsed_positions(spark, base))


def routed_positions(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct topic position classified and routed with the current mapping."""
    return E.route_envelopes(flattened_positions(spark, base), mapping_now(spark, base))


def routed_deliveries(spark: SparkSession, base: str, deal: Callable[[DataFrame], DataFrame] = spread) -> DataFrame:
    """Every delivery (replayed copies included) classified and routed with the current mapping.

    ``deal`` shares the deliveries out over tasks: ``spread_by_size`` if the result is persisted.
    """
    prepare_session(spark)
    return E.transform_envelopes(deal(T.topic_messages(spark, base)), mapping_now(spark, base))


def accepted(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("error_reason").isNull())
