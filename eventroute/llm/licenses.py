"""Find licence notices and identifier tags in texts.

An Aho-Corasick automaton goes once over the words of a text and finds all notice phrases and the
tag that announces a licence expression.  Expressions (``MIT OR (Apache-2.0 AND BSD-3-Clause)``) are
read with a shunting-yard parser: of alternatives the freest counts, of joint terms the strictest,
and an exception makes a licence a little freer.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventroute.llm.texts import per_text, read_texts

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
NOTICE_PHRASES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "isc license": "isc",
}
TAG = "spdx license identifier"
# How freely a text under each kind of licence may be used; the first beginning that fits counts.
FREEDOM = {
    "cc-by-nc": 0.3, "cc-by-nd": 0.3, "cc-by-sa": 0.6, "cc-by": 0.8, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
    "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "mpl": 0.7, "lgpl": 0.6, "agpl": 0.4, "gpl": 0.5, "reserved": 0.0,
}
UNKNOWN_LICENSE = 0.5
NOTHING_FOUND = 0.5
EXCEPTION_BONUS = 0.1

_BINDS = {"or": 1, "and": 2, "with": 3}
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_TERM = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)", re.ASCII)


def freedom(label: str) -> float:
    return next((value for start, value in FREEDOM.items() if label.startswith(start)), UNKNOWN_LICENSE)


def read_expression(text: str) -> tuple[set[str], float] | None:
    """Licences named by the expression that ``text`` begins with, and how freely it lets one use them.

    What follows the expression is ignored.  None if there is no valid expression.
    """
    output: list[str] = []
    waiting: list[str] = []
    at, after_term, deep = 0, False, 0
    # The last place where the expression was complete: terms put out and operators waiting.
    complete: tuple[int, list[str]] | None = None
    while found := _TERM.match(text, at):
        term = found[1].lower()
        if term == "(" and not after_term:
            waiting.append(term)
            deep += 1
        elif term == ")" and after_term and deep:
            deep -= 1
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif term in _BINDS and after_term:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[term]:
                output.append(waiting.pop())
            waiting.append(term)
            after_term = False
        elif term not in _BINDS and term not in "()" and not after_term:
            output.append(term)
            after_term = True
        else:
            break
        at = found.end()
        if after_term and not deep:
            # Outside parentheses at most one operator of each kind waits.
            complete = len(output), waiting[::-1]
    if complete is None:
        return None
    values: list[tuple[set[str], float]] = []
    for term in output[: complete[0]] + complete[1]:
        if term not in _BINDS:
            values.append(({term}, freedom(term)))
            continue
        (right, right_value), (left, left_value) = values.pop(), values.pop()
        if term == "with":
            values.append((left, min(left_value + EXCEPTION_BONUS, 1.0)))
        else:
            values.append((left | right, (max if term == "or" else min)(left_value, right_value)))
    return values[0]


def license_scanner() -> Callable[[str], dict]:
    """A function that reports on one text."""
    automaton = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, TAG}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    def scan(text: str) -> dict:
        words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")
        words = [word for word in words if word]
        line = b" ".join([b"", *words, b""]).decode("utf-8", "surrogatepass")
        n_base, first, last = 0, None, None
        counted_to = words_before = 0
        base: set[str] = set()
        labels: set[str] = set()
        values: list[float] = []
        tagged = False
        for end, phrase in automaton.iter(line):
            if phrase in BASE_PHRASES:
                # Matches come in the order of their ends, so spaces are counted on from the last one.
                words_before += line.count(" ", counted_to, end)
                counted_to = end
                start = words_before - phrase.count(" ") - 1
                n_base += 1
                first = start if first is None else min(first, start)
                last = start if last is None else max(last, start)
                base.add(BASE_PHRASES[phrase])
            if phrase in NOTICE_PHRASES:
                labels.add(NOTICE_PHRASES[phrase])
            tagged = tagged or phrase == TAG
        values = [freedom(label) for label in base | labels]
        for written in _EXPRESSION.finditer(text) if tagged else ():
            if read := read_expression(written[1]):
                labels |= read[0]
                values.append(read[1])
        return {
            "n_words": len(words),
            "n_base": n_base,
            "first_word": first,
            "last_word": last,
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | labels)),
            "score": min(values, default=NOTHING_FOUND),
        }

    return scan


def license_report(text: Column) -> Column:
    """Words, notices and labels of each text as a struct; a null text counts as empty.

    ``n_base`` counts all places of the base phrases, ``first_word`` and ``last_word`` say where the
    first and the last of them start.  ``labels`` holds those of all notices and expressions.
    ``score`` is how freely the text may be used by the strictest of them: 1 without limits, 0 not
    at all, and 0.5 if nothing was found.
    """
    longs, strings = ["n_words", "n_base", "first_word", "last_word"], ["base_labels", "labels"]
    kind = pa.struct([(c, pa.int64()) for c in longs] + [(c, pa.string()) for c in strings] + [("score", pa.float64())])
    returns = ", ".join([f"{c} long" for c in longs] + [f"{c} string" for c in strings] + ["score double"])
    return per_text(license_scanner, returns, kind)(text)


def scan_documents(spark: SparkSession, base: str) -> DataFrame:
    """The licence report of every document, as ``license_report`` gives it.

    Repeated rows are reported each on their own; an empty table gives no rows.
    """
    docs = read_texts(spark, base, "documents", "doc_id", "text")
    return docs.select("doc_id", license_report(F.col("text")).alias("report")).select("doc_id", "report.*")
