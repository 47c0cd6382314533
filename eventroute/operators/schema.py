"""Field inventories and typed schemas of routed records.

Routed records keep their open JSON shape.  These operators describe it: which top-level keys
occur, with which JSON types, and which typed schema holds all values of a destination table.

Types are inferred from the *shapes* of values, the schemas that Spark derives for each variant.
Records share few shapes, so they are counted first and only the distinct ones are taken apart
into places: a path below the record and a JSON type met there.  Places are plain rows, so those
of several batches merge by union, and a schema never has to be merged with another schema.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventroute.functions import payload as P

PLACES = "array<struct<path: array<string>, type: string>>"
_PLACES_ARROW = pa.list_(pa.struct([("path", pa.list_(pa.string())), ("type", pa.string())]))

# Tokens of a shape such as ``OBJECT<a: BIGINT, `b c`: ARRAY<VARIANT>>``.
_TOKEN = re.compile(r"(`(?:[^`]|``)*`|[^\s`<>,:]+): |(OBJECT|ARRAY)<|(>)|([A-Z_]+)(?:\((\d+),(\d+)\))?")
_SCALARS = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "BIGINT": "integer", "DOUBLE": "fraction", "VARIANT": "mixed"}
# In an array, integers beside fractions such as 10.0 look like integers of more than 64 bits.
_UNCLEAR = r"ARRAY<.*DECIMAL\((19|[23][0-9]),0\)"


def top_level_fields(df: DataFrame, doc: str, keep: list[str]) -> DataFrame:
    """One row per (input row, top-level key): ``keep`` columns, ``field``, ``json_type``."""
    entries = df.select(*keep, F.explode(F.map_entries(F.col(doc))).alias("_e"))
    return entries.select(
        *keep, F.col("_e.key").alias("field"), P.json_type(F.col("_e.value")).alias("json_type")
    )


def shape_places(shape: str) -> list[dict[str, object]]:
    """Every path below a value of this shape, with the JSON type met there.

    A path is made of the keys of objects after a dot and of ``[]`` for the elements of arrays.
    """
    places: list[dict[str, object]] = []
    path: list[str] = []
    within: list[str] = []
    for key, opened, closed, name, precision, scale in _TOKEN.findall(shape):
        if key:
            path.append("." + (key[1:-1].replace("``", "`") if key.startswith("`") else key))
            continue
        if closed:
            if within.pop() == "ARRAY":
                path.pop()
        elif opened:
            places.append({"path": list(path), "type": opened.lower()})
            within.append(opened)
            if opened == "ARRAY":
                path.append("[]")
            continue
        elif name == "DECIMAL":
            places.append({"path": list(path), "type": "long_integer" if scale == "0" and int(precision) > 18 else "fraction"})
        else:
            places.append({"path": list(path), "type": _SCALARS.get(name, "mixed")})
        if within and within[-1] == "OBJECT":
            path.pop()
    return places


def _places_of(shapes: pa.Array) -> pa.Array:
    return pa.array([shape_places(shape) for shape in shapes.to_pylist()], type=_PLACES_ARROW)


def place_types(records: DataFrame, keys: list[str], doc: str = "doc") -> DataFrame:
    """(keys, path, type, records): the JSON types met at every place of the records of each group.

    ``records`` counts the records with that type at a top-level key; deeper down it only says that
    there are some.  A SQL NULL in the map counts as a JSON null.
    """
    entries = records.select(*keys, F.explode(F.map_entries(doc)).alias("_e"))
    values = entries.select(*keys, F.array(F.concat(F.lit("."), F.col("_e.key"))).alias("path"), F.col("_e.value").alias("value"))
    shape = F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
    found = []
    while True:
        shapes = values.groupBy(*keys, "path", shape.alias("shape")).agg(F.count("*").alias("records")).checkpoint()
        unclear = F.col("shape").rlike(_UNCLEAR)
        inner = shapes.filter(~unclear).select(*keys, "path", "records", F.inline(F.arrow_udf(_places_of, PLACES)("shape")).alias("below", "type"))
        found.append(inner.select(*keys, F.concat("path", "below").alias("path"), "type", "records"))
        if shapes.filter(unclear).isEmpty():
            break
        kind = F.when(F.col("shape").startswith("ARRAY"), "array").otherwise("object")
        found.append(shapes.filter(unclear).select(*keys, "path", kind.alias("type"), "records"))
        values = _opened(values.filter(shape.rlike(_UNCLEAR)), keys)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.groupBy(*keys, "path", "type").agg(F.sum("records").alias("records"))


def _opened(values: DataFrame, keys: list[str]) -> DataFrame:
    """What is inside objects and arrays: their fields and elements, with longer paths."""
    fields = F.transform(
        F.map_entries(P.as_object("value")),
        lambda e: F.struct(F.concat(F.lit("."), e["key"]).alias("step"), e["value"].alias("value")),
    )
    elements = F.transform(
        F.col("value").try_cast("array<variant>"), lambda v: F.struct(F.lit("[]").alias("step"), v.alias("value"))
    )
    inner = values.select(*keys, "path", F.explode(F.coalesce(fields, elements)).alias("_e"))
    return inner.select(*keys, F.concat("path", F.array("_e.step")).alias("path"), F.col("_e.value").alias("value"))


def merged_type(types: set[str], inner: dict[str, T.DataType | None]) -> T.DataType | None:
    """The type that holds all values with these JSON types, or None if they hold only empty objects.

    ``inner`` has the types of what is inside them, by field or ``[]``; it is None for what holds
    only empty objects.
    """
    types = types - {"null"}
    if types == {"array"}:
        # An array that is always empty counts as one of nulls.
        element = inner.get("[]", T.StringType())
        return None if element is None else T.ArrayType(element)
    if types == {"object"}:
        fields = [T.StructField(step[1:], kind) for step, kind in sorted(inner.items()) if kind is not None]
        return T.StructType(fields) if fields else None
    if types == {"integer"}:
        return T.LongType()
    if types and types <= {"integer", "long_integer"}:
        return T.DecimalType(38, 0)
    if types and types <= {"integer", "long_integer", "fraction"}:
        return T.DoubleType()
    return T.BooleanType() if types == {"boolean"} else T.StringType()


def table_types(places: Iterable[Row]) -> dict[str, T.StructType]:
    """One typed schema per table from rows with ``table``, ``path`` and ``type``, fields sorted by name.

    The schema of a table of which no record has a field with a value is empty.
    """
    types: dict[tuple[str, ...], set[str]] = {}
    for row in places:
        types.setdefault((row["table"], *row["path"]), set()).add(row["type"])
    inner: dict[tuple[str, ...], dict[str, T.DataType | None]] = {}
    for place in sorted(types, key=len, reverse=True):
        inner.setdefault(place[:-1], {})[place[-1]] = merged_type(types[place], inner.pop(place, {}))
    return {table: merged_type({"object"}, fields) or T.StructType() for (table,), fields in inner.items()}


def infer_table_schemas(spark: SparkSession, routed: DataFrame) -> DataFrame:
    """``(table, field, data_type, present)`` of the accepted records (``doc``, the routed map) of each table.

    Integers become ``bigint`` (``decimal(38,0)`` beyond 64 bits), fractions ``double`` (mixed with
    integers too), arrays ``array<T>``, objects ``struct<...>`` with sorted fields, null-only fields
    ``string``, other mixes ``string``; fields holding only empty objects vanish.  Key case is kept
    (``Date`` and ``date`` are separate fields).  ``present`` counts the records having the key.
    """
    places = place_types(routed, ["table"]).collect()
    present: dict[tuple[str, str], int] = {}
    for row in places:
        if len(row["path"]) == 1:
            place = row["table"], row["path"][0][1:]
            present[place] = present.get(place, 0) + row["records"]
    rows = [(table, field.name, field.dataType.simpleString(), present[table, field.name])
            for table, kind in table_types(places).items() for field in kind]
    return spark.createDataFrame(rows, "table string, field string, data_type string, present long")
