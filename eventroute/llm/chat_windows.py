"""Format conversations as training windows of a limited number of tokens.

The running sum of a conversation's tokens lies on a grid whose spacing is the room for new turns in
a window.  Turns that start and end in one grid cell make a span; one that reaches into the next
cell makes a span of its own.  So every span fits the room, unless a single turn is longer than it,
and each turn finds its span without looking at the others.

A window is the conversation's opening system turn, then earlier turns of limited length, then the
span.  Everything before the span is repeated from earlier windows and masked, so each assistant
text counts once in the loss.

Turns are written between markers.  A backslash and the opening of a marker inside a text are
written as ``\\b`` and ``\\o``, and a line break inside a role as ``\\n``, which can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 1024
HISTORY_TOKENS = 256
START, END = "<|im_start|>", "<|im_end|>\n"
# Turns of one conversation are summed in slices of this many turn numbers.
SLICE_TURNS = 4096


def estimated_tokens(text: Column) -> Column:
    """Words and signs of a text, and four for the markers."""
    return F.regexp_count(text, F.lit(r"(?U)\w+|[^\w\s]")) + 4


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("\\o"))


def unescape(text: Column) -> Column:
    for written, meant in (("\\n", "\n"), ("\\o", "<|"), ("\\b", "\\")):
        text = F.replace(text, F.lit(written), F.lit(meant))
    return text


def _placed_turns(turns: DataFrame) -> DataFrame:
    """Turns with their ``number`` in the conversation and ``start``, the tokens before them.

    Both are counted within slices of the conversation and carried on from slice to slice.
    """
    order = ["turn", "role", "text"]
    clean = turns.select(
        F.col("conv_id"),
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tokens", estimated_tokens(F.col("text")).cast("long")).withColumn(
        "slice", F.floor(F.col("turn") / SLICE_TURNS)
    )
    carried = Window.partitionBy("conv").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = clean.groupBy("conv", "slice").agg(F.count("*").alias("n"), F.sum("tokens").alias("all")).select(
        "conv", "slice", F.coalesce(F.sum("n").over(carried), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("all").over(carried), F.lit(0)).alias("tokens_before"),
    )
    within = Window.partitionBy("conv", "slice").orderBy(*order)
    numbered = clean.withColumn("place", F.row_number().over(within) - 1).withColumn(
        "end", F.sum("tokens").over(within.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.join(slices, ["conv", "slice"]).select(
        "conv_id", "conv", "role", "text", "tokens",
        (F.col("turns_before") + F.col("place")).alias("number"),
        (F.col("tokens_before") + F.col("end") - F.col("tokens")).alias("start"),
    )


def chat_windows(turns: DataFrame, window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """Training windows of ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, equal ones by role and text, and repeated rows are turns of their own.  A
    null turn comes first, a null role or text counts as empty, and null conv_ids are one
    conversation.  Returns conv_id, ``window`` (ascending), ``text``, ``loss`` (start and length of
    each stretch that counts, in characters from 0) and ``repeated`` (turns before the new ones).
    """
    placed = _placed_turns(turns)
    opening = placed.filter((F.col("number") == 0) & (F.col("role") == "system")).select(
        "conv", F.col("role").alias("system_role"), F.col("text").alias("system_text"), F.col("tokens").alias("system_tokens")
    )
    # A long system turn leaves less room for new turns, but never less than for history.
    room = F.greatest(F.lit(window_tokens - history_tokens) - F.coalesce("system_tokens", F.lit(0)), F.lit(history_tokens))
    last_token = F.col("start") + F.col("tokens") - 1
    fresh = placed.join(opening.select("conv", "system_tokens"), "conv", "left").withColumn("room", room).withColumn(
        "cell", F.floor(F.col("start") / F.col("room"))
    ).withColumn("window", 2 * F.col("cell") + (F.floor(last_token / F.col("room")) > F.col("cell")).cast("long"))
    spans = fresh.groupBy("conv", "window").agg(
        F.min("start").alias("span_start"), F.first("room").alias("room"), F.first("conv_id").alias("conv_id")
    )
    reach = F.sequence(
        F.floor(F.greatest(F.col("span_start") - history_tokens, F.lit(0)) / F.col("room")),
        F.floor(F.greatest(F.col("span_start") - 1, F.lit(0)) / F.col("room")),
    )
    is_opening = (F.col("number") == 0) & (F.col("role") == "system")
    history = spans.select("conv", "window", "span_start", F.explode(reach).alias("cell")).join(
        fresh.filter(~is_opening).drop("window"), ["conv", "cell"]
    ).filter((F.col("start") >= F.col("span_start") - history_tokens) & (F.col("start") < F.col("span_start")))
    kept_opening = spans.filter("span_start > 0").join(opening, "conv").select(
        "conv_id", "conv", "window", F.lit(0).cast("long").alias("number"), F.col("system_role").alias("role"),
        F.col("system_text").alias("text"), F.lit(False).alias("new"),
    )
    columns = ["conv_id", "conv", "window", "number", "role", "text"]
    written = fresh.select(*columns, F.lit(True).alias("new")).unionByName(
        history.select(*columns, F.lit(False).alias("new"))
    ).unionByName(kept_opening)

    header = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    pieces = written.withColumn("header", header).withColumn("body", escape(F.col("text"))).withColumn(
        "piece", F.concat("header", "body", F.lit(END))
    )
    before = Window.partitionBy("conv", "window").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("header")
    counts = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(begin.alias("start"), F.length("body").alias("length")))
    return pieces.select("conv_id", "conv", "window", "number", "piece", "new", counts.alias("loss")).groupBy("conv", "window").agg(
        F.first("conv_id").alias("conv_id"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("number", "piece"))), lambda t: t["piece"]), "").alias("text"),
        F.sort_array(F.collect_list("loss")).alias("loss"),
        F.count_if(~F.col("new")).alias("repeated"),
    ).drop("conv")


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows hold, one row a conversation, found from their text and loss mask alone.

    Returns conv_id, n_turns, turns_sha256 (role and text of every new turn, each with a line
    break), loss_chars and loss_sha256 (all text that counts) and formatted_chars.
    """
    turns = F.slice(F.split("text", r"<\|im_end\|>\n"), F.col("repeated").cast("int") + 1, F.size(F.split("text", r"<\|im_end\|>\n")))
    new = F.transform(F.filter(turns, lambda t: t != ""), lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t)))

    def role(turn: Column) -> Column:
        return F.substring_index(turn, "\n", 1)

    plain = F.transform(new, lambda t: F.concat(
        unescape(role(t)), F.lit("\n"), unescape(F.substring(t, F.length(role(t)) + 2, F.length(t))), F.lit("\n")
    ))
    counted = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"])))
    parts = windows.select(
        "conv_id", "window", F.size(new).alias("n"), F.length("text").alias("chars"),
        F.array_join(plain, "").alias("turns"), F.array_join(counted, "").alias("counted"),
    )
    in_order = F.sort_array(F.collect_list(F.struct("window", "turns", "counted")))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), in_order.alias("parts")
    )

    def joined(name: str) -> Column:
        return F.array_join(F.transform("parts", lambda part: part[name]), "")

    return whole.select(
        "conv_id", "n_turns", F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("counted")).cast("long").alias("loss_chars"), F.sha2(joined("counted"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
