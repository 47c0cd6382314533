"""From raw documents to packed training sequences, in five stages.

1. Quality rules drop texts that are too short, repeat themselves or look like no language.
2. The toxicity model drops texts that it calls toxic.
3. Of equal texts one stays.
4. Of near copies one stays.
5. What is left is tokenised and packed into sequences of fixed length.

Each stage takes (spark, docs, folder of the tables) and works on all rows that the one before it
kept.  Its result is written below the shared checkpoint folder and read again, so that a lost
executor costs no more than a part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventroute.llm import exact_copies, near_copies, packing, quality_rules, toxicity
from eventroute.llm.texts import store
from eventroute.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def toxicity_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return toxicity.keep_harmless(docs, read_table(spark, base, "labels"))


def exact_copies_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def near_copies_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


# Python workers still hold what earlier stages left, so packing remembers little.
REMEMBERED_CHUNKS = 40_000


def packing_stage(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return packing.pack_texts(docs, packing.read_tokenizer(), remembered=REMEMBERED_CHUNKS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_stage),
    ("toxicity", toxicity_stage),
    ("exact copies", exact_copies_stage),
    ("near copies", near_copies_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The packed pieces of all documents below ``base`` that pass the stages."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
