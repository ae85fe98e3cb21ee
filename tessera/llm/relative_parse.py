"""Cut repeated word sequences, found by relative Lempel-Ziv parsing.

Segments of documents are parsed in the order of ids against a reference block
that holds all earlier ones. The block is indexed by its windows. Where a segment
has a window that the block knows, the match is followed to its end and becomes
a factor; all windows inside a factor are repeated. Windows that reach over the
end of a factor may still match elsewhere, so the parse goes on with the first
of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tessera.llm.repeats import kept_units, with_repeats
from tessera.llm.words import run_hashes, word_hashes

WINDOW = 50


class Words:
    """A text as the words between its ASCII white space."""

    def __init__(self, window: int = WINDOW):
        self.window, self.run = window, min(window, 8)

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, units: list[bytes]) -> bytes:
        return b" ".join(units)

    def run_hashes(self, units: list[bytes]) -> np.ndarray:
        return run_hashes(word_hashes(units), self.run)


class ReferenceBlock:
    """Segments added so far, and where each of their windows first stands."""

    def __init__(self, window: int):
        self.window = window
        self.segments: list[list[bytes]] = []
        self.places: dict[int, tuple[int, int]] = {}

    def _prints(self, words: list[bytes]) -> list[int]:
        joined, at, ends = b" ".join(words), 0, []
        for word in words:
            at += len(word) + 1
            ends.append(at)
        starts = [0, *ends]
        return [xxhash.xxh3_128_intdigest(joined[starts[i]:ends[i + self.window - 1] - 1]) for i in range(len(words) - self.window + 1)]

    def add(self, words: list[bytes]) -> None:
        number = len(self.segments)
        self.segments.append(words)
        for i, found in enumerate(self._prints(words)):
            self.places.setdefault(found, (number, i))

    def factors(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(first word, length) of every factor that is at least a window long."""
        at, prints = 0, self._prints(words)
        while at < len(prints):
            segment, start = self.places.get(prints[at], (None, 0))
            source = self.segments[segment] if segment is not None else []
            size = 0
            while at + size < len(words) and start + size < len(source) and words[at + size] == source[start + size]:
                size += 1
            if size >= self.window:
                yield at, size
                at += size - self.window
            at += 1


def earlier_windows(segments: list[bytes], ids: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int]]:
    """(segment, first, count): ranges of windows that a segment with a smaller id holds. Ids ascend."""
    block, waiting, found = ReferenceBlock(window), [], []
    for number, (segment, id_) in enumerate(zip(segments, ids.tolist())):
        if waiting and waiting[0][0] < id_:
            for _, words in waiting:
                block.add(words)
            waiting = []
        words = segment.split(b" ")
        found += [(number, first, size - window + 1) for first, size in block.factors(words)]
        waiting.append((id_, words))
    return found


def cut_repeated_words(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document: its id, ``n_words``, ``n_removed``, ``kept`` and ``kept_sha256``.

    A word goes if a sequence of ``window`` words that covers it also starts in
    a document with a smaller id, as the texts were given. ``kept`` joins the
    other words by single spaces. Ids are integers. Documents with equal ids do
    not count against each other, a missing id is larger than all others, and a
    missing text has no words. An empty table gives no rows.
    """
    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            rows = []
            for text, repeats, copy in zip(*(table.column(c).to_pylist() for c in (1, 2, 3))):
                words = text.split()
                stays = kept_units(len(words), window, repeats, copy)
                kept = b" ".join(w for w, s in zip(words, stays.tolist()) if s) if repeats or copy else b" ".join(words)
                rows.append((len(words), int((~stays).sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([table.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 4, types))],
                                             ["id", "n_words", "n_removed", "kept", "kept_sha256"])

    found = with_repeats(docs, Words(window), lambda segments, ids: earlier_windows(segments, ids, window), id_column, text_column)
    return found.mapInArrow(cut, "id long, n_words long, n_removed long, kept string, kept_sha256 string").withColumnRenamed("id", id_column)
