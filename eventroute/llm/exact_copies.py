"""Exact duplicates by sorting the texts themselves.

Texts are range-partitioned by what they say, with splitters that Spark samples, and sorted
within each partition, which puts equal texts side by side; neighbours are then compared in full.
The range keys are short extracts of the text, so the sample stays small however long the texts
are, and texts that only begin alike still spread out.

A text with very many copies would fill one partition.  Such texts are found by counting extracts
first, and their copies are sorted in slices by id; the slices of one text are put together by its
digest, one row a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventroute.llm.texts import ascii_lower, store
from eventroute.operators.joins import dimension_join
from eventroute.sources.tables import read_table

# A text is sorted in slices if it makes up more than one row in HOT_SHARE or has more than
# SLICE_ROWS copies; there are enough slices for about SLICE_ROWS copies in each.
HOT_SHARE = 1000
SLICE_ROWS = 100_000
LEAST_SLICES = 256
EXTRACT_CHARS = 48


def _with_extracts(docs: DataFrame) -> DataFrame:
    """(row, text, head, mark): ``head`` begins the text, ``mark`` tells texts with one head apart."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    middle = F.substring(text, F.floor(F.length(text) / 2).cast("int") + 1, EXTRACT_CHARS)
    return docs.select(F.struct("*").alias("row")).select(
        "row",
        ascii_lower(F.left(text, F.lit(EXTRACT_CHARS))).alias("head"),
        F.xxhash64(F.length(text), ascii_lower(middle), ascii_lower(F.right(text, F.lit(EXTRACT_CHARS)))).alias("mark"),
    )


def _hot_marks(keyed: DataFrame) -> DataFrame:
    """(hot_mark, slices) of the marks whose copies are sorted in slices."""
    copies = F.col("count")
    counts = keyed.groupBy(F.col("mark").alias("hot_mark")).count()
    hot = counts.filter((copies > 1) & ((copies * HOT_SHARE > keyed.count()) | (copies > SLICE_ROWS)))
    return hot.select("hot_mark", F.greatest(F.lit(LEAST_SLICES), F.ceil(copies / SLICE_ROWS)).alias("slices"))


def group_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the group of copies it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Returns
    ``row`` (the input row as a struct), ``keep_id`` (the largest doc_id of the group; null only
    if no copy has one), ``group_size``, ``kept`` (true for exactly one row of a group, one with
    that id) and ``text_sha256`` of the lower-cased text.
    """
    keyed = _with_extracts(docs)
    marked = dimension_join(keyed, store(_hot_marks(keyed), "frequent-texts"), F.col("mark") == F.col("hot_mark"))
    piece = F.coalesce(F.pmod(F.xxhash64("row.doc_id"), F.col("slices")), F.lit(-1))
    placed = marked.select("row", "head", "mark", piece.alias("piece")).repartitionByRange("head", "mark", "piece")
    texts = placed.withColumn("text", ascii_lower(F.coalesce(F.col("row.text"), F.lit(""))))
    same = Window.partitionBy("head", "mark", "piece", "text")
    found = texts.withColumn("doc_id", F.col("row.doc_id")).select(
        "row", "piece", "doc_id", F.sha2(F.col("text"), 256).alias("text_sha256"),
        F.row_number().over(same.orderBy(F.col("doc_id").desc_nulls_last())).alias("place"),
        F.max("doc_id").over(same).alias("keep_id"),
        F.count("*").over(same).alias("group_size"),
    )
    sliced = found.filter((F.col("piece") >= 0) & (F.col("place") == 1)).groupBy(F.col("text_sha256").alias("digest")).agg(
        F.max("keep_id").alias("all_id"),
        F.sum("group_size").alias("all_size"),
        F.max_by("piece", F.struct(F.col("keep_id").isNotNull(), "keep_id", "piece")).alias("kept_piece"),
    )
    # A few rows as a rule; sent to all tasks only once counted, so that texts are not dealt out again.
    joined = dimension_join(found, store(sliced, "sliced-copies"), (F.col("piece") >= 0) & (F.col("text_sha256") == F.col("digest")))
    return joined.select(
        "row",
        F.coalesce("all_id", "keep_id").alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        ((F.col("place") == 1) & (F.coalesce("kept_piece", "piece") == F.col("piece"))).alias("kept"),
        "text_sha256",
    )


def label_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document the copy that stays: doc_id, keep_id, group_size, kept, text_sha256."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return group_copies(docs).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest doc_id."""
    return group_copies(docs).filter("kept").select("row.*")
