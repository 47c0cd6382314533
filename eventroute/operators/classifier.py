"""Predict an envelope's device type from its content with multinomial naive Bayes.

Features of a flattened envelope (device_type, table and date excluded):

* ``f:<key>``              the key is present
* ``t:<key>:<json type>``  the key holds a value of that JSON type
* ``v:<key>=<text>``       a short string value (at most ``MAX_VALUE_CHARS``)

Training is two group-bys (per label, per label and feature).  Scoring joins
each record's features to the per-feature weights and sums per (record,
label); only labels sharing a feature with the record are scored.  The model
is a DataFrame: nothing passes through the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventroute.functions import payload as P

# A longer string value is a feature by its digest, so features stay short.
MAX_VALUE_CHARS = 40
EXCLUDED_KEYS = ("device_type", "table", "date")


def envelope_features(df: DataFrame, doc: str, keep: list[str]) -> DataFrame:
    """One row per (record, feature): ``keep`` columns plus ``feature``."""
    e = df.select(*keep, F.explode(F.map_entries(F.col(doc))).alias("_e")).filter(
        ~F.col("_e.key").isin(*EXCLUDED_KEYS)
    )
    key, value = F.col("_e.key"), F.col("_e.value")
    text = value.try_cast("string")
    shown = F.when(F.char_length(text) <= MAX_VALUE_CHARS, text).otherwise(F.sha2(text, 256))
    feats = F.array(
        F.concat(F.lit("f:"), key),
        F.concat(F.lit("t:"), key, F.lit(":"), P.json_type(value)),
        F.when(F.schema_of_variant(value) == "STRING", F.concat(F.lit("v:"), key, F.lit("="), shown)),
    )
    return e.select(*keep, F.explode(feats).alias("feature")).filter(F.col("feature").isNotNull())


@dataclass
class DeviceTypeModel:
    """Naive Bayes weights: ``weights(feature, label, w)`` and ``labels(label, prior, base)``."""

    weights: DataFrame
    labels: DataFrame


def train(training: DataFrame, doc: str = "flat", label: str = "device_type_text") -> DeviceTypeModel:
    """Fit the model on records with a known ``label``."""
    rows = training.select(F.monotonically_increasing_id().alias("_id"), F.col(label).alias("label"), doc)
    feats = envelope_features(rows, doc, ["label"])
    counts = feats.groupBy("label", "feature").agg(F.count(F.lit(1)).alias("c"))
    vocabulary = counts.select("feature").distinct().count()
    per_label = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("label").agg(F.sum("c").alias("t"))
    records = rows.count()
    labels = per_label.join(totals, "label").select(
        "label",
        F.log(F.col("n") / F.lit(records)).alias("prior"),
        (-F.log(F.col("t") + F.lit(vocabulary))).alias("base"),
    )
    weights = counts.select("feature", "label", F.log(F.col("c") + F.lit(1)).alias("w"))
    return DeviceTypeModel(weights=weights, labels=labels)


def predict(model: DeviceTypeModel, records: DataFrame, ids: list[str], doc: str = "flat") -> DataFrame:
    """``ids`` plus ``predicted`` (a training label) and ``confidence`` in [0, 1], one row a record.

    A record without any feature that the model knows gets the most common label.
    """
    feats = envelope_features(records, doc, ids)
    n_feats = feats.groupBy(*ids).agg(F.count(F.lit(1)).alias("_nf"))
    matched = feats.join(model.weights, "feature")
    sums = matched.groupBy(*ids, "label").agg(F.sum("w").alias("_w"))
    scored = sums.join(n_feats, ids).join(model.labels, "label", "inner").select(
        *ids, "label",
        (F.col("prior") + F.col("_nf") * F.col("base") + F.col("_w")).alias("score"),
    )
    best = scored.groupBy(*ids).agg(
        F.max_by("label", "score").alias("predicted"),
        F.max("score").alias("_top"),
        F.collect_list("score").alias("_scores"),
    )
    mass = F.aggregate(
        F.transform("_scores", lambda s: F.exp(s - F.col("_top"))), F.lit(0.0), lambda a, b: a + b
    )
    known = best.select(*ids, "predicted", (F.lit(1.0) / mass).alias("confidence"))
    common = model.labels.orderBy(F.desc("prior"), "label").select("label", F.exp("prior").alias("share")).first()
    if common is None:
        return known
    return records.select(*ids).join(known, ids, "left").select(
        *ids, F.coalesce("predicted", F.lit(common.label)).alias("predicted"),
        F.coalesce("confidence", F.lit(common.share)).alias("confidence"),
    )
