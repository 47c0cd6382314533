"""Label records whose device type is missing or unmapped with a predicted device type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.operators import classifier as K
from eventroute.operators import envelope as E
from eventroute.plans.common import routed_positions

POSITION = ["topic", "partition", "offset"]


def device_type_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Train on accepted records, then predict for absent or unmapped device types."""
    routed = routed_positions(spark, base).select(
        *POSITION, "flat", "device_type_text", "error_reason", "pre_reason", "parse_status"
    ).checkpoint()
    model = K.train(routed.filter(F.col("error_reason").isNull()))
    targets = routed.filter(
        (F.col("error_reason") == E.UNMAPPED_DEVICE_TYPE)
        | (F.col("pre_reason") == E.MISSING_DEVICE_TYPE)
    )
    return K.predict(model, targets, POSITION)
