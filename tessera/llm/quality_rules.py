"""Reject poor documents by a cascade of rules, cheapest rejections first.

Every rule is a Spark expression over the text. On a small sample, each is timed
and its rejections are counted; the rules are then asked in the order of
rejections per second, and a document that one rule rejects is not shown to the
next. The order changes the cost only: a document is rejected if any rule
rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # words that must recur together to count as repeated
FEWEST_WORDS = 20


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def n_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def word_chars(text: Column) -> Column:
    """Characters (code points) inside words."""
    return F.length(F.regexp_replace(text, SPACES, "")).cast("long")


def n_symbols(text: Column) -> Column:
    """Characters that mark-up, tables and prices use more than prose does."""
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    return bind(_worded_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _repeat_positions(hashes: Column) -> Column:
    """Positions, in order, whose hash occurs more than once."""
    by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i).getField("h") == x.getField("h"), F.lit(False))
        own = F.filter(ranked, lambda x, i: F.when(i > 0, same(x, i - 1)).otherwise(False) | same(x, i + 1))
        return F.array_sort(F.transform(own, lambda x: x.getField("i")))

    return bind(by_hash, repeated)


def n_repeat_words(text: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that the text holds twice or more, the first time included.

    Runs are compared by a 64-bit hash.
    """
    def covered(positions: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        add = lambda a, p: F.struct((a.getField("n") + F.least(F.lit(WINDOW), p - a.getField("last"))).alias("n"), p.alias("last"))
        return F.aggregate(positions, start, add, lambda a: a.getField("n"))

    def count(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
        any_twice = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(_repeat_positions(h)))
        return F.when(F.size(words) <= WINDOW, 0).otherwise(bind(runs, any_twice))

    return bind(F.filter(F.split(text, SPACES, -1), lambda w: w != ""), count).cast("long")


def too_short(words: Column) -> Column:
    return words < FEWEST_WORDS


def repetitive(words: Column, repeated: Column) -> Column:
    return 100 * repeated > 30 * words


def base_rules(text: Column) -> dict[str, Column]:
    """Texts under 20 words, and texts with over 30 % of their words in repeated runs."""
    return {"too_short": too_short(n_words(text)), "repetitive": repetitive(n_words(text), n_repeat_words(text))}


def style_rules(text: Column) -> dict[str, Column]:
    """Texts that are mostly mark-up, capitals, separators or the same line."""
    return {
        "symbols": n_symbols(text) > 0.5 * n_words(text),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) > 0.5 * word_chars(text),
        "separators": F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\p{N}\s]++(?!\S)")) > 0.25 * n_words(text),
        "same_lines": n_dup_lines(text) > 0.5 * F.size(_worded_lines(text)),
    }


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = 1000) -> dict[str, Column]:
    """The rules by rejections per second, as measured on ``sample_rows`` rows of ``docs``."""
    sample = cut_lineage(docs.limit(sample_rows).repartition(1))
    rates = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.select(F.count_if(rule)).first()[0]
        rates[name] = (rejected + 1) / (time.perf_counter() - began)
    return {name: rules[name] for name in sorted(rules, key=rates.get, reverse=True)}


def first_rejection(rules: dict[str, Column]) -> Column:
    """The name of the first rule that rejects, or null; later rules are not computed then."""
    verdict = None
    for name, rule in rules.items():
        verdict = F.when(rule, name) if verdict is None else verdict.when(rule, name)
    return verdict


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that no rule rejects.

    A missing or empty text has too few words and goes. Rows are judged one by
    one, so repeated rows share their fate. An empty table stays empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.filter(first_rejection(order_rules(docs, base_rules(text) | style_rules(text))).isNull())
