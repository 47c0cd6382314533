"""Cell store jobs: current state, version reads, collisions, compaction and loads."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.operators import cells as C
from eventroute.schemas import CELL_TABLE_SCHEMA
from eventroute.session import fresh_dir
from eventroute.sinks.catalog import publish_table, register_table, table_exists
from eventroute.sources import tables as T

VERSIONS_KEPT = 3


def cells_current_state(spark: SparkSession, base: str) -> DataFrame:
    """Current value of every cell, the newest version winning, write order breaking ties."""
    return C.current_cells(T.cell_store(spark, base))


CELLS_CURRENT_STATE_SQL = """
SELECT row_key, family, qualifier,
       arg_max(value, (version, seq)) AS value, max(version) AS version,
       arg_max(seq, (version, seq)) AS seq, arg_max(writer, (version, seq)) AS writer,
       count(*) AS versions
FROM cell_store GROUP BY row_key, family, qualifier
"""


def random_writer_keys(spark: SparkSession) -> DataFrame:
    """The row keys random-key writers use: rowkey1 .. rowkey100."""
    return spark.range(1, C.RANDOM_KEYS + 1).select(
        F.concat(F.lit(C.RANDOM_KEY_PREFIX), F.col("id").cast("string")).alias("row_key")
    )


def cells_get_versions(spark: SparkSession, base: str, n: int = VERSIONS_KEPT) -> DataFrame:
    """Up to the n newest versions of each cell of the random-key writers' row keys."""
    got = C.get_versions(T.cell_store(spark, base), random_writer_keys(spark), n)
    return got.select("row_key", "family", "qualifier", "rank", "value", "version", "seq")


CELLS_GET_VERSIONS_SQL = """
WITH r AS (SELECT row_key, family, qualifier,
                  CAST(row_number() OVER (PARTITION BY row_key, family, qualifier
                                          ORDER BY version DESC, seq DESC) AS INTEGER) AS rank,
                  value, version, seq
           FROM cell_store
           WHERE row_key IN (SELECT 'rowkey' || i FROM range(1, 101) t(i)))
SELECT * FROM r WHERE rank <= 3
"""


def cell_write_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Per row key and writer: writes, current writes and writes hidden by later ones."""
    return C.write_collisions(T.cell_store(spark, base))


CELL_WRITE_COLLISIONS_SQL = """
WITH w AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                        ORDER BY version DESC, seq DESC) AS rn FROM cell_store)
SELECT row_key, writer, count(*) AS writes,
       CAST(count(*) FILTER (WHERE rn = 1) AS BIGINT) AS current,
       CAST(count(*) FILTER (WHERE rn > 1) AS BIGINT) AS hidden
FROM w GROUP BY row_key, writer
"""


def cells_compact_versions(spark: SparkSession, base: str, n: int = VERSIONS_KEPT) -> DataFrame:
    """Rewrite the cell store keeping the n newest versions of each cell, then switch readers."""
    root = fresh_dir(spark, "cells-compact")
    name = "cells_" + root.rsplit("-", 1)[-1]
    T.cell_store(spark, base).select(*CELL_TABLE_SCHEMA.fieldNames()).write.parquet(root + "/v1")
    register_table(spark, name, root + "/v1", CELL_TABLE_SCHEMA)
    kept = C.newest_versions(spark.table(name), n).drop("rank")
    kept.select(*CELL_TABLE_SCHEMA.fieldNames()).write.parquet(root + "/v2")
    publish_table(spark, name, root + "/v2", CELL_TABLE_SCHEMA)
    return spark.table(name).select(*C.CELL_TABLE_COLUMNS)


CELLS_COMPACT_VERSIONS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                        ORDER BY version DESC, seq DESC) AS rn FROM cell_store)
SELECT row_key, family, qualifier, value, version, seq, writer FROM r WHERE rn <= 3
"""


def record_to_cell(spark: SparkSession, base: str) -> DataFrame:
    """Each landing line as one cf:z cell write under a random row key rowkey1..rowkey100."""
    lines = T.source_lines(spark, base)
    return lines.select(
        "path", "line_no", C.random_row_key().alias("row_key"),
        F.lit(C.RECORD_FAMILY).alias("family"), F.lit(C.RECORD_QUALIFIER).alias("qualifier"),
        "value",
    )


def load_lines(spark: SparkSession, lines: DataFrame, name: str, path: str) -> int:
    """Report whether the cell table ``name`` exists, then append every line as a random-key cell.

    ``path`` is the table's folder; the table is made if there is none.  The
    lines get one version, newer than all that are stored, which is returned.
    """
    exists = table_exists(spark, name)
    print(f"table {name} exists: {exists}")
    stored = spark.table(name).agg(F.max("version")).first()[0] if exists else None
    version = max(int(time.time() * 1000), (stored or 0) + 1)
    cells = C.records_as_cells(lines, "value", F.lit(version), "bulk-load")
    cells.select(*CELL_TABLE_SCHEMA.fieldNames()).write.mode("append").parquet(path)
    register_table(spark, name, path, CELL_TABLE_SCHEMA)
    return version


def text_bulk_load_cells(spark: SparkSession, base: str) -> DataFrame:
    """Load every landing line into a new cell table and read its current cells."""
    root = fresh_dir(spark, "bulk-load")
    name = "cell_load_" + root.rsplit("-", 1)[-1]
    load_lines(spark, T.source_lines(spark, base), name, root)
    return C.current_cells(spark.table(name)).select("row_key", "family", "qualifier", "value")


def text_load_existing_cells(spark: SparkSession, base: str) -> DataFrame:
    """Load every landing line into a copy of the cell store, hiding what their row keys held.

    Earlier versions stay stored.  ``loaded`` says which current cells come
    from this load.
    """
    root = fresh_dir(spark, "load-existing")
    name = "cell_load_" + root.rsplit("-", 1)[-1]
    T.cell_store(spark, base).select(*CELL_TABLE_SCHEMA.fieldNames()).write.parquet(root)
    register_table(spark, name, root, CELL_TABLE_SCHEMA)
    version = load_lines(spark, T.source_lines(spark, base), name, root)
    return C.current_cells(spark.table(name)).select(
        "row_key", "family", "qualifier", "value", (F.col("version") == version).alias("loaded")
    )


RANGE_FILES, LOOKED_UP = 16, 10


def cells_range_files(spark: SparkSession, base: str, n: int = RANGE_FILES) -> DataFrame:
    """Rewrite the cell store into at most ``n`` files of separate row-key ranges, one row for each.

    Prints the newest cells of ten row keys, found by opening only the files that can hold them.
    """
    path = fresh_dir(spark, "range-files")
    cells = T.cell_store(spark, base)
    if cells.isEmpty():
        return spark.createDataFrame([], "first_key string, last_key string, row_keys long, cells long")
    C.write_ranges(cells, path, n)
    some = [row.row_key for row in random_writer_keys(spark).limit(LOOKED_UP).collect()]
    C.read_keys(spark, path, some).select(*C.CELL, "version", "seq").show(LOOKED_UP)
    return spark.read.parquet(path + "/ranges").select("first_key", "last_key", "row_keys", "cells")
