"""Stretches of text that repeat the same words over and over.

A run with period q is a stretch of words in which each word equals the one q
places on. In terms of suffixes: the one at the run's start and the one q words
later share all words up to the run's end. Suffixes are therefore united into
classes by decreasing length of what they share (Kruskal's algorithm on
neighbours in suffix order), and every class keeps its positions in order. Two
positions that become neighbours in a class while no further apart than the
words they share seed a run, of which the distance is the smallest period.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import utf8

LEAST_WORDS = 6
LEAST_REPEATS = 4
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def shared_prefixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the next one.

    Ranks of stretches of 1, 2, 4, ... words are kept until all differ; going
    back through them gives the shared lengths.
    """
    n, width = len(codes), 1
    ranks = [np.append(codes + 1, 0).astype(np.int32)]
    while ranks[-1].max(initial=0) < n:
        last = ranks[-1].astype(np.int64)
        ahead = np.zeros(n, np.int64)
        ahead[:n - width] = last[width:n]
        ranks.append(np.append(np.unique(last[:n] * (n + 1) + ahead, return_inverse=True)[1] + 1, 0).astype(np.int32))
        width *= 2
    order = np.argsort(ranks[-1][:n])
    a, b, shared = order[:-1], order[1:], np.zeros(max(0, n - 1), np.int64)
    for rank in reversed(ranks):
        shared += np.where(rank[a + shared] == rank[b + shared], width, 0)
        width //= 2
    return order, shared


def periodic_runs(words: list[bytes], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start, then period.

    A run has at least ``least_words`` words and ``least_repeats`` periods, and no
    neighbouring word continues it.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than three periods can have several neighbours in a class")
    known: dict[bytes, int] = {}
    codes = [known.setdefault(w, len(known)) for w in words]
    if len(words) < least_words or len(known) == len(words):
        return []
    order, shared = shared_prefixes(np.array(codes))
    # A run's first two periods share its words but for one period.
    least = min(max(least_words, least_repeats * q) - q for q in range(1, least_words))
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    runs = []
    for a, b, length in zip(order[edges].tolist(), order[edges + 1].tolist(), shared[edges].tolist()):
        small, large = sorted((classes.get(a) or [a], classes.get(b) or [b]), key=len)
        # Pairs of neighbours in the united class of which one comes from each.
        pairs, before = [], -1
        for x in small:
            at = bisect(large, x)
            if at and large[at - 1] > before:
                pairs.append((large[at - 1], x))
            if before >= 0 and (at_before := bisect(large, before)) < at:
                pairs.append((before, large[at_before]))
            before = x
        if (at := bisect(large, before)) < len(large):
            pairs.append((before, large[at]))
        for i, j in pairs:
            period = j - i
            if length + period >= max(least_words, least_repeats * period) and (i == 0 or codes[i - 1] != codes[j - 1]):
                runs.append((i, length + period, period))
        for x in small:
            insort(large, x)
            classes[x] = large
        classes[large[0]] = classes[a] = classes[b] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, with one period of every run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()])


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = LEAST_WORDS,
                       least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """The id column, ``runs`` (start, length, period, counted in words) and ``collapsed``, the text with one period of each run.

    Words stand between ASCII white space. Whole texts are read, each on its own;
    a missing or empty text has no runs, repeated rows give equal results, and an
    empty table gives no rows. A text takes about a hundred bytes of memory per
    word while it is searched.
    """

    def find(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            runs, texts = [], []
            for text in table.column(1):
                words = text.as_py().split()
                own = periodic_runs(words, least_words, least_repeats)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                texts.append(collapse(words, own))
            yield pa.RecordBatch.from_arrays([table.column(0), pa.array(runs, RUNS), pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["id", "runs", "collapsed"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
            .mapInArrow(find, f"id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
            .withColumnRenamed("id", id_column))
