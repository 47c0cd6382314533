"""Column expressions over message bodies: decode, parse, flatten, read fields.

Everything here is a built-in Spark expression, so it runs inside the JVM with
no Python per row.  Parsed envelopes are ``MAP<STRING, VARIANT>``: a map keeps
"key absent" apart from "key holds JSON null" (a variant null is not a SQL
NULL), which the flattening and routing rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcomes of decoding one message body, in the order they are checked.
NULL_VALUE = "null_value"
MALFORMED_JSON = "malformed_json"
NOT_OBJECT = "not_object"
OK = "ok"

# A parser that stops after the first JSON value would accept '{"a":1} x'.
# The body is parsed inside a two-element array whose second element is this
# marker; the body is one JSON value exactly when the array has two elements
# and the second is the marker.
END_MARKER = "eventroute-end-of-message-5c1d7e0a"

ENVELOPE_TYPE = "map<string,variant>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decoded_text(value: Column | str) -> Column:
    """The body as text.  Binary bodies are reinterpreted as UTF-8 bytes as-is."""
    return _c(value).cast("string")


def wrapped_parse(text: Column | str) -> Column:
    """``ARRAY<VARIANT>`` of [body, marker...] for a parseable body, else NULL."""
    wrapped = F.concat(F.lit("["), _c(text), F.lit(f'\n,"{END_MARKER}"]'))
    return F.try_parse_json(wrapped).try_cast("array<variant>")


def parse_outcome(value: Column | str, text: Column | str, wrapped: Column | str) -> Column:
    """null_value, malformed_json, not_object or ok for one body."""
    value, text, wrapped = _c(value), _c(text), _c(wrapped)
    well_formed = (
        wrapped.isNotNull()
        & (F.size(wrapped) == 2)
        & (F.element_at(wrapped, 2).try_cast("string") == F.lit(END_MARKER))
    )
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(~F.is_valid_utf8(text) | ~F.coalesce(well_formed, F.lit(False)), F.lit(MALFORMED_JSON))
        .when(F.element_at(wrapped, 1).try_cast(ENVELOPE_TYPE).isNull(), F.lit(NOT_OBJECT))
        .otherwise(F.lit(OK))
    )


def body_value(wrapped: Column | str) -> Column:
    """The parsed body as a VARIANT (the first element of the wrapped parse)."""
    return F.element_at(_c(wrapped), 1)


def as_object(v: Column | str) -> Column:
    """A variant as ``MAP<STRING, VARIANT>`` when it is a JSON object, else NULL."""
    return _c(v).try_cast(ENVELOPE_TYPE)


def wrapper_object(doc: Column | str, wrapper: str) -> Column:
    """``doc[wrapper]`` as a map when it is a JSON object, else NULL."""
    return F.try_element_at(_c(doc), F.lit(wrapper)).try_cast(ENVELOPE_TYPE)


def lift_children(doc: Column | str, wrapper: str, child: Column | str) -> Column:
    """Set each child of ``doc[wrapper]`` on the root, then remove ``wrapper``.

    ``child`` is ``wrapper_object(doc, wrapper)``, passed as its own column so
    it is evaluated once per row rather than once per key.  A same-named root
    key is replaced, JSON null included, and objects are replaced whole.  A
    wrapper that is not an object (null, array, string, number) contributes
    nothing but is still removed; a child named like the wrapper is removed
    with it.
    """
    doc, child = _c(doc), _c(child)
    kept = F.map_filter(
        doc,
        lambda k, _v: (k != F.lit(wrapper))
        & ~F.coalesce(F.map_contains_key(child, k), F.lit(False)),
    )
    lifted = F.map_filter(child, lambda k, _v: k != F.lit(wrapper))
    return F.when(child.isNull(), kept).otherwise(F.map_concat(kept, lifted))


def has_key(doc: Column | str, key: str) -> Column:
    return F.coalesce(F.map_contains_key(_c(doc), F.lit(key)), F.lit(False))


def field(doc: Column | str, key: str) -> Column:
    """The variant under ``key``; SQL NULL when the key is absent."""
    return F.try_element_at(_c(doc), F.lit(key))


def variant_text(v: Column | str) -> Column:
    """A JSON value as the router reads it as text.

    Strings unchanged, numbers in decimal, ``true``/``false``, JSON null as the
    text ``null``, objects and arrays as the empty string, absent as SQL NULL.
    """
    v = _c(v)
    as_str = v.try_cast("string")
    maybe_nested = as_str.startswith("{") | as_str.startswith("[")
    shape = F.schema_of_variant(v)
    nested = shape.startswith("OBJECT") | shape.startswith("ARRAY")
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(maybe_nested & nested, F.lit(""))
        .otherwise(as_str)
    )


def json_type(v: Column | str) -> Column:
    """JSON type of a map value: string, integer, fraction, boolean, object, array or null.

    A SQL NULL map value (as routing writes for a NULL date) is JSON null.
    Integers that fit 64 bits are stored as BIGINT and larger ones as
    DECIMAL(p,0) with p >= 19; a number written with a fraction part is a
    DECIMAL of smaller precision even when that part is zero (``10.0``).
    """
    shape = F.schema_of_variant(_c(v))
    return (
        F.when(_c(v).isNull() | (shape == "VOID"), F.lit("null"))
        .when(shape == "STRING", F.lit("string"))
        .when(shape == "BOOLEAN", F.lit("boolean"))
        .when(shape.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(shape.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$"), F.lit("integer"))
        .when(shape.startswith("DECIMAL") | shape.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .when(shape.startswith("OBJECT"), F.lit("object"))
        .when(shape.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lower(shape))
    )


def string_field(doc: Column | str, key: str) -> Column:
    """``doc[key]`` when it is a JSON string, else NULL."""
    v = field(doc, key)
    return F.when(F.schema_of_variant(v) == "STRING", v.try_cast("string"))


def integer_field(doc: Column | str, key: str) -> Column:
    """``doc[key]`` as BIGINT when it is a JSON integer, else NULL."""
    v = field(doc, key)
    shape = F.schema_of_variant(v)
    is_int = shape.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_int, v.try_cast("bigint"))


def with_routing(doc: Column | str, table: Column | str, date: Column | str) -> Column:
    """``doc`` with ``table`` and ``date`` set, replacing same-named keys.

    A NULL date is written as JSON null, as the router stores it.
    """
    doc = _c(doc)
    rest = F.map_filter(doc, lambda k, _v: ~k.isin("table", "date"))
    routing = F.create_map(
        F.lit("table"), _c(table).cast("variant"), F.lit("date"), _c(date).cast("variant")
    )
    return F.map_concat(rest, routing)


def to_json_text(doc: Column | str) -> Column:
    """One-line JSON text of an envelope map; JSON nulls are kept.

    The map is turned into one variant object first, which serializes much
    faster than a map of separate variants.
    """
    return F.to_json(F.to_variant_object(_c(doc)))
