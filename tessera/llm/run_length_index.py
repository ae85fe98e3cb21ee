"""Cut repeated byte strings, found with a run-length compressed suffix index.

The Burrows-Wheeler transform of a repetitive text consists of few long runs of
one character. Within a run, the suffixes one position to the left are
neighbours too. So it is enough to keep, for the ends of runs, a suffix, the one
sorted before it, and the length of what they share; for every other position,
both follow from the sample at or before it. Streaming over the text, that gives
the matching statistics which link equal windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.repeats import kept_units, with_repeats

WINDOW = 50


class Bytes:
    """A text as its UTF-8 bytes."""

    run = 16

    def __init__(self, window: int = WINDOW):
        self.window = window

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, units: bytes) -> bytes:
        return units

    def run_hashes(self, units: bytes) -> np.ndarray:
        count = max(0, len(units) - self.run + 1)
        words = np.empty(count + 8, np.uint64)
        padded = units + bytes(16)
        for shift in range(8):
            own = words[shift::8]
            own[:] = np.frombuffer(padded, "<u8", len(own), shift)
        out = words[:count] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:count + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(32))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the length compared."""
    size, covered = len(text), 6
    padded = np.r_[text, np.zeros(covered, text.dtype)].astype(np.int64)
    keys = np.zeros(size, np.int64)
    for i in range(covered):
        keys = keys << 9 | padded[i:i + size]
    while True:
        order = np.argsort(keys)
        ranked = keys[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.r_[1, ranked[1:] != ranked[:-1]])
        if rank[order[-1]] == size:
            return order
        keys = rank * (size + 1) + np.r_[rank[covered:], np.zeros(min(covered, size), np.int64)]
        covered *= 2


def run_samples(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the first row of every run of the transform: its suffix, the one before it, and their common length."""
    order = suffix_order(text)
    transform = np.where(order == 0, -1, text[order - 1])  # nothing stands before the start
    # Segments are matched on their own, so each start of one is a sample too.
    heads = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] == 0)) + 1
    here, before = order[heads], order[heads - 1]
    length, open_ = np.zeros(len(heads), np.int64), np.arange(len(heads))
    padded = np.r_[text, 0]
    while len(open_):
        a, b = here[open_] + length[open_], before[open_] + length[open_]
        # Segments end in 0, and nothing is matched beyond.
        open_ = open_[(padded[a] == padded[b]) & (padded[a] != 0)]
        length[open_] += 1
    by_place = np.argsort(here)
    return here[by_place], before[by_place], length[by_place]


def _smallest(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The smallest id on the chain of links from every position, by doubling the jumps."""
    while True:
        further = links[links]
        ids = np.minimum(ids, ids[links])
        if (further == links).all():
            return ids
        links = further


def earlier_windows(segments: list[bytes], ids: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int]]:
    """(segment, first, count): ranges of windows that a segment with a smaller id holds. Segments differ."""
    sizes = np.array([len(s) + 1 for s in segments])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(s + b"\0" for s in segments), np.uint8).astype(np.int16) + 1
    text[ends - 1] = 0
    here, before, length = run_samples(text)
    place = np.arange(len(text))
    sample = np.searchsorted(here, place, "right") - 1
    past = place - here[sample]
    linked = (sample >= 0) & (length[sample] - past >= window)
    up, down = place.copy(), place.copy()
    up[linked] = (before[sample] + past)[linked]
    down[up[linked]] = place[linked]
    own = np.repeat(ids, sizes)
    repeated = np.flatnonzero(np.minimum(_smallest(own, up), _smallest(own, down)) < own)
    if not len(repeated):
        return []
    segment = np.searchsorted(ends, repeated, "right")
    cuts = np.flatnonzero(np.r_[True, (np.diff(repeated) > 1) | (np.diff(segment) > 0), True])
    first = repeated[cuts[:-1]]
    return list(zip(segment[cuts[:-1]].tolist(), (first - (ends - sizes)[segment[cuts[:-1]]]).tolist(), np.diff(cuts).tolist()))


def cut_repeated_bytes(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document: its id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``kept_sha256``.

    A byte goes if a string of ``window`` bytes that covers it also starts in a
    document with a smaller id, as the texts were given. ``kept`` holds the other
    bytes, which need not be whole characters. Ids are integers. Documents with
    equal ids do not count against each other, a missing id is larger than all
    others, and a missing text is empty. An empty table gives no rows.
    """
    units = Bytes(window)

    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            rows = []
            for text, repeats, copy in zip(*(table.column(c).to_pylist() for c in (1, 2, 3))):
                stays = kept_units(len(text), window, repeats, copy)
                kept = np.frombuffer(text, np.uint8)[stays].tobytes() if repeats or copy else text
                spans = int((np.diff(np.r_[1, stays]) < 0).sum())
                rows.append((len(text), len(text) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays([table.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 5, types))],
                                             ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    found = with_repeats(docs, units, lambda segments, ids: earlier_windows(segments, ids, window), id_column, text_column)
    return found.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string").withColumnRenamed(
        "id", id_column)
