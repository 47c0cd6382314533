"""Classify, flatten and route message envelopes.

The steps, per message:

1. decode the body as UTF-8 and parse it as exactly one JSON value;
2. require an object (``not_object`` otherwise);
3. lift the children of ``enriched`` to the root, then those of ``parsed``;
4. read ``device_type`` and ``time`` as text;
5. look the device type up in the current mapping (exact text);
6. derive the ``dd-MM-yyyy`` partition date from ``time``, leniently;
7. write the flattened record, with ``table`` and ``date`` set, as JSON text.

A message that fails a step gets the first ``error_reason`` that applies, in
the order of ``REASONS``, and carries no table, date or record.

The whole chain is one Catalyst plan of built-in expressions.  The parse and
the flattening are the expensive parts, so their outputs go through
``evaluate_once``: later filters do not copy them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventroute.functions import payload as P
from eventroute.functions.dates import with_lenient_time
from eventroute.operators.barrier import evaluate_once
from eventroute.operators.joins import DEFAULT_BROADCAST_ROWS, dimension_join

MISSING_ENRICHED = "missing_enriched"
MISSING_PARSED = "missing_parsed"
MISSING_DEVICE_TYPE = "missing_device_type"
UNMAPPED_DEVICE_TYPE = "unmapped_device_type"
MISSING_TIME = "missing_time"

# Rejection reasons in the order they are checked.
REASONS = [
    P.NULL_VALUE,
    P.MALFORMED_JSON,
    P.NOT_OBJECT,
    MISSING_ENRICHED,
    MISSING_PARSED,
    MISSING_DEVICE_TYPE,
    UNMAPPED_DEVICE_TYPE,
    MISSING_TIME,
]

POSITION = ["topic", "partition", "offset"]


def parse_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``parse_status`` and ``root`` (the body as ``MAP<STRING,VARIANT>``).

    ``value_col`` may be BINARY (topic records) or STRING (text lines).  Every
    input column is kept.
    """
    text = P.decoded_text(value_col)
    staged = messages.withColumn("_text", text).withColumn("_wrapped", P.wrapped_parse("_text"))
    keep = [c for c in messages.columns]
    out = evaluate_once(
        staged,
        keep=keep,
        computed={
            "parse_status": P.parse_outcome(value_col, "_text", "_wrapped"),
            "value_chars": F.char_length("_text").cast("bigint"),
            "root": P.as_object(P.body_value("_wrapped")),
        },
    )
    return out.withColumn(
        "root", F.when(F.col("parse_status") == P.OK, F.col("root"))
    ).withColumn(
        "value_chars",
        F.when(F.col("parse_status").isin(P.OK, P.NOT_OBJECT), F.col("value_chars")),
    )


def flatten_envelopes(parsed: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Add ``flat`` (the envelope after both lifts), the pre-lookup reason and field texts.

    A wrapper named in ``optional`` counts as an empty object when it is absent.

    ``flat`` is set only when both wrappers were present in turn.
    ``pre_reason`` is the first rejection reason that does not need the mapping.
    """
    def present(doc: str, wrapper: str) -> Column:
        return F.col(doc).isNotNull() if wrapper in optional else P.has_key(doc, wrapper)

    df = parsed.withColumn("_has_enriched", present("root", "enriched")).withColumn(
        "_enriched", P.wrapper_object("root", "enriched")
    )
    df = df.withColumn(
        "_step1", F.when(F.col("_has_enriched"), P.lift_children("root", "enriched", "_enriched"))
    )
    df = df.withColumn("_has_parsed", present("_step1", "parsed")).withColumn(
        "_parsed", P.wrapper_object("_step1", "parsed")
    )
    df = df.withColumn(
        "_flat", F.when(F.col("_has_parsed"), P.lift_children("_step1", "parsed", "_parsed"))
    )
    df = df.withColumn("_dt_text", P.variant_text(P.field("_flat", "device_type")))
    pre = (
        F.when(F.col("parse_status") != P.OK, F.col("parse_status"))
        .when(~F.col("_has_enriched"), F.lit(MISSING_ENRICHED))
        .when(~F.col("_has_parsed"), F.lit(MISSING_PARSED))
        .when(F.col("_dt_text").isNull(), F.lit(MISSING_DEVICE_TYPE))
    )
    keep = [c for c in parsed.columns if c != "root"]
    return evaluate_once(
        df,
        keep=keep,
        computed={
            "flat": F.col("_flat"),
            "device_type_text": F.col("_dt_text"),
            "time_text": P.variant_text(P.field("_flat", "time")),
            "pre_reason": pre,
        },
    )


def route_envelopes(
    flattened: DataFrame,
    mapping: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    optional: Collection[str] = (),
) -> DataFrame:
    """Look up destinations and finish classification.

    With ``time`` in ``optional`` an envelope without a time is accepted and gets no date.

    ``mapping`` is ``(device_type, table)`` with one row per device type
    (``current_mapping``).  Adds ``error_reason``, ``table``, ``date``,
    ``doc`` (the routed envelope as a map) and ``record`` (``doc`` as JSON
    text); all but the first stay NULL for rejected messages.
    """
    dim = mapping.select(
        F.col("device_type").alias("_dt"), F.col("table").alias("_mapped_table")
    )
    joined = dimension_join(
        flattened, dim, F.col("device_type_text") == F.col("_dt"), "left", max_broadcast_rows
    )
    reason = (
        F.when(F.col("pre_reason").isNotNull(), F.col("pre_reason"))
        .when(F.col("_mapped_table").isNull(), F.lit(UNMAPPED_DEVICE_TYPE))
    )
    if "time" not in optional:
        reason = reason.when(F.col("time_text").isNull(), F.lit(MISSING_TIME))
    df = joined.withColumn("error_reason", reason)
    accepted = F.col("error_reason").isNull()
    df = df.withColumn("table", F.when(accepted, F.col("_mapped_table")))
    df = with_lenient_time(
        df.withColumn("_time", F.when(accepted, F.col("time_text"))), "_time", "date"
    )
    df = df.withColumn("doc", F.when(accepted, P.with_routing("flat", "table", "date")))
    df = df.withColumn("record", P.to_json_text("doc"))
    return df.drop("_dt", "_mapped_table", "_time")


ON_ERROR_MODES = ("quarantine", "fail")


def transform_envelopes(
    messages: DataFrame,
    mapping: DataFrame,
    value_col: str = "value",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    on_error: str = "quarantine",
    optional: Collection[str] = (),
) -> DataFrame:
    """Parse, flatten and route every message; one output row per input row.

    ``optional`` names parts that an envelope may lack: ``enriched``, ``parsed``, ``time``.

    ``on_error="quarantine"`` (default) labels bad messages with
    ``error_reason`` so callers can set them aside.  ``on_error="fail"`` makes
    the job fail on the first bad message it evaluates, naming its reason, for
    pipelines that must stop rather than skip.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    routed = route_envelopes(
        flatten_envelopes(parse_messages(messages, value_col), optional), mapping, max_broadcast_rows, optional
    )
    if on_error == "fail":
        reason = F.col("error_reason")
        routed = routed.withColumn(
            "error_reason",
            F.when(
                reason.isNotNull(),
                F.raise_error(F.concat(F.lit("rejected message: "), reason)),
            ).cast("string"),
        )
    return routed


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Replayed deliveries of a position are identical copies, so de-duplicating
    whole rows gives one row per position.  Grouping on whole rows lets Spark
    use a hash aggregate (with partial aggregation before the shuffle); keeping
    "the first value per position" would need a sort of every message body,
    because a binary aggregation buffer rules the hash aggregate out.
    """
    return messages.dropDuplicates()
