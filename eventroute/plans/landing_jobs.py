"""Landing-file checks: per file, how many lines are blank, comments, repeats or not JSON objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.functions import payload as P
from eventroute.operators import envelope as E
from eventroute.operators.spread import spread_by_size
from eventroute.session import fresh_dir, prepare_session
from eventroute.sources import tables as T
from eventroute.sources.text import read_lines, write_lines

BOM = "﻿"
REPLACEMENT = "�"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add per-line flags: blank, comment, bom, crlf, replacement and not_object."""
    body = F.regexp_replace("value", f"^{BOM}", "")
    trimmed = F.regexp_replace(body, r"(?U)^\s+|\s+$", "")
    flagged = lines.select(
        "path", "line_no", "value",
        body.alias("_body"),
        (trimmed == "").alias("blank"),
        ((trimmed != "") & trimmed.startswith("#")).alias("comment"),
        F.col("value").startswith(BOM).alias("bom"),
        F.col("value").endswith("\r").alias("crlf"),
        F.col("value").contains(REPLACEMENT).alias("replacement"),
    )
    parsed = E.parse_messages(flagged, "_body")
    return parsed.withColumn(
        "not_object", ~F.col("blank") & ~F.col("comment") & (F.col("parse_status") != P.OK)
    ).drop("_body", "root", "value_chars", "parse_status")


def landing_file_validation(spark: SparkSession, base: str) -> DataFrame:
    """Per landing file: lines, blank, comment, bom, crlf, repeated, not_object, replacement.

    Lines that are not JSON objects (and neither blank nor comments) are
    written to a quarantine table with their path and line number.
    """
    prepare_session(spark)
    flagged = classify_lines(spread_by_size(T.source_lines(spark, base))).persist()
    quarantine = fresh_dir(spark, "landing-quarantine")
    flagged.filter("not_object").select("path", "line_no", "value").hint("rebalance").write.parquet(quarantine)

    def count(flag: str) -> F.Column:
        return F.count_if(F.col(flag)).alias(flag)

    per_file = flagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        count("blank"), count("comment"), count("bom"), count("crlf"),
        count("not_object"), count("replacement"),
    )
    repeats = flagged.groupBy("path", "value").agg(F.count(F.lit(1)).alias("_n")).groupBy("path").agg(
        F.sum(F.col("_n") - 1).alias("repeated")
    )
    return per_file.join(repeats, "path").select(
        "path", "lines", "blank", "comment", "bom", "crlf", "repeated", "not_object", "replacement"
    )


def text_scan(spark: SparkSession, base: str) -> DataFrame:
    """Write the landing lines out as text files and scan them back, one row per line.

    Blank and repeated lines survive the round trip; returns the file each
    line was read from and the line text.
    """
    folder = fresh_dir(spark, "text-scan")
    write_lines(T.source_lines(spark, base), folder)
    return read_lines(spark, folder)
