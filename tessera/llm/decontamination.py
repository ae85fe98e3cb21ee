"""Find benchmark passages in training documents by winnowing.

Of every window of ``window`` words, the smallest hash of its ``GRAM``-word runs
is kept as a fingerprint. Equal windows have equal fingerprints, so a join of
the fingerprints of documents and benchmark items misses no shared window. Each
document is then searched for the windows of the items it met in that join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import utf8
from tessera.llm.words import LETTERS_AND_DIGITS, run_hashes, sliding_min, word_hashes

GRAM = 5
# Size of the bit filter that spares the join most fingerprints of documents.
FILTER_BITS = 1 << 23


def _words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS_AND_DIGITS).split()


def fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window of words, its smallest run hash."""
    gram = min(GRAM, window)
    return sliding_min(run_hashes(hashes, gram), window - gram + 1)


def _item_fingerprints(items: DataFrame, window: int) -> DataFrame:
    """(item, ids, size, fingerprint): an item of fewer words than a window is one window of its own size."""

    def find(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            rows = []
            for i, item in enumerate(table.column(0).to_pylist()):
                hashes = word_hashes(_words(item))
                size = min(window, len(hashes))
                found = np.unique(fingerprints(hashes, window) if size == window else run_hashes(hashes, size)[:size])
                rows += [(i, size, x) for x in found.view(np.int64).tolist()]
            at, sizes, prints = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [*(table.column(c).take(pa.array(at)) for c in (0, 1)), pa.array(sizes.astype(np.int32)), pa.array(prints)],
                ["item", "ids", "size", "fingerprint"])

    return items.mapInArrow(find, "item binary, ids array<string>, size int, fingerprint long")


def _filter_bits(prints: DataFrame) -> np.ndarray:
    """A bit for every fingerprint's remainder; its size is fixed."""
    slot = F.pmod(F.col("fingerprint"), F.lit(FILTER_BITS))
    found = (prints.groupBy(F.shiftright(slot, 3).alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1, cast(pmod(fingerprint, {FILTER_BITS}) & 7 as int))")).alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def _word_spans(text: bytes, starts: np.ndarray, item: list[bytes], window: int) -> list[tuple[int, int]]:
    """First and last-but-one word of every place where a window of the item occurs.

    ``text`` holds the document's words with one space before and after each.
    """
    size, spans = min(window, len(item)), []
    for i in range(len(item) - size + 1):
        wanted = b" " + b" ".join(item[i:i + size]) + b" "
        at = text.find(wanted)
        while at >= 0:
            first = int(np.searchsorted(starts, at))
            spans.append((first, first + size))
            at = text.find(wanted, at + 1)
    return spans


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_column: str = "doc_id",
                   text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """For every document: its id, ``n_words``, ``n_hit`` and ``item_ids``.

    Words are runs of letters, digits and non-ASCII characters, in lower case.
    ``n_hit`` counts the words inside any occurrence of ``window`` consecutive
    words of an item, or of a whole shorter item; ``item_ids`` lists, as sorted
    text, the items with such windows. Missing texts have no words; items
    without words match nothing, and items without an id are not listed.
    Documents with equal or missing ids are each judged by their own text. An
    empty benchmark leaves all counts of hits at 0.
    """
    docs = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    items = benchmark.select(F.col(item_column).cast("string").alias("item_id"), utf8(text_column).alias("item"))
    prints = _item_fingerprints(items.groupBy("item").agg(F.collect_set("item_id").alias("ids")), window)
    short = [r[0] for r in prints.filter(F.col("size") < window).select("size").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast((_filter_bits(prints), short))

    def find(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, short = shared.value
        for table in tables:
            words = [_words(t) for t in table.column(1).to_pylist()]
            hashes = word_hashes(w for own in words for w in own)
            ends, places, values = np.cumsum([len(w) for w in words]), [], []
            # Windows may reach into the next text here; the search settles it.
            for size in (window, *short):
                found = (fingerprints(hashes, window) if size == window else run_hashes(hashes, size)).view(np.int64)
                slot = found & (FILTER_BITS - 1)
                hit = np.flatnonzero((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
                places.append(np.searchsorted(ends, hit, "right"))
                values.append(found[hit])
            pairs = np.unique(np.stack([np.concatenate(places), np.concatenate(values)]), axis=1)
            yield pa.RecordBatch.from_arrays([table.column(0).take(pa.array(pairs[0])), pa.array(pairs[1])], ["id", "fingerprint"])

    met = (docs.mapInArrow(find, f"id {kind}, fingerprint long").join(prints, "fingerprint")
           .groupBy("id").agg(F.collect_set(F.struct("item", "ids")).alias("items")))

    def search(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            counts, hits, found = [], [], []
            for text, items in zip(table.column(1).to_pylist(), table.column(2).to_pylist()):
                words = _words(text)
                spans, own = np.zeros(len(words) + 1, np.int64), set()
                if items:
                    joined = b" " + b" ".join(words) + b" "
                    starts = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
                    for item in items:
                        if places := _word_spans(joined, starts, _words(item["item"]), window):
                            own.update(item["ids"])
                            first, end = np.array(places).T
                            np.add.at(spans, first, 1)
                            np.add.at(spans, end, -1)
                counts.append(len(words))
                hits.append(int((np.cumsum(spans) > 0).sum()))
                found.append(sorted(own))
            yield pa.RecordBatch.from_arrays(
                [table.column(0), pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.string()))],
                ["id", "n_words", "n_hit", "item_ids"])

    same = F.col("d.id").eqNullSafe(F.col("m.id"))
    return (docs.alias("d").join(met.alias("m"), same, "left").select("d.id", "d.text", "m.items")
            .mapInArrow(search, f"id {kind}, n_words long, n_hit long, item_ids array<string>").withColumnRenamed("id", id_column))
