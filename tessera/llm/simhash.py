"""Near-duplicate groups by SimHash, with Golay codewords as fuzzy join keys.

A 64-bit fingerprint is cut into three segments of 22, 21 and 21 bits. If two
fingerprints differ in at most four bits, then either one segment is equal, or
at least two segments differ in exactly one bit. The first case is found by the
segments themselves. For the second, the perfect (23, 12, 7) Golay code helps:
all codewords within the least distance that always holds one, or one bit more
where that distance is three, give a segment one to six codeword indices, and
segments that differ in one bit share at least one of them. A key is such an
index and one half of another segment, which a single error cannot spoil on both
sides. Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage, utf8
from tessera.llm.components import connected_components
from tessera.llm.words import LOWER

GENERATOR = 0b101011100011  # of the Golay code, as a polynomial
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
MOST_BITS = 4
SEED = 42


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of all 23-bit words, and the error patterns (-1: none) that each syndrome stands for."""
    power, remainders = 1, []
    for _ in range(23):
        remainders.append(power)
        power <<= 1
        power ^= GENERATOR * (power >> 11)
    syndromes = np.zeros(1, np.uint16)
    for r in remainders:
        syndromes = np.concatenate([syndromes, syndromes ^ np.uint16(r)])
    patterns: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in combinations(range(23), weight):
            own = patterns.setdefault(int(syndromes[error := sum(1 << b for b in bits)]), [])
            own.append(error)
    return syndromes, np.array([own + [-1] * (6 - len(own)) for _, own in sorted(patterns.items())])


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Six columns with the indices of the codewords near each 23-bit word; -1 where there are fewer."""
    syndromes, patterns = _golay_tables()
    errors = patterns[syndromes[words]]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs so that rows at most ``MOST_BITS`` bits apart share a key."""
    segments = [((prints >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64) for first, size in SEGMENTS]
    columns = [(np.int64(i) << 40) | s for i, s in enumerate(segments)]
    near = [codeword_indices(s) for s in segments[:2]]
    for kind, (i, j) in enumerate(combinations(range(3), 2)):
        for half, part in enumerate((segments[j] & 0x7FF, segments[j] >> 11)):
            label = np.int64(3 + 2 * kind + half) << 40
            columns += [np.where(c < 0, -1, label | (part << 12) | c) for c in near[i].T]
    keys = np.stack(columns, axis=1)
    rows, at = np.nonzero(keys >= 0)
    return rows, keys[rows, at]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: the bits set in over half of their hashes."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]][:max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[-len(starts):] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends)], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``fingerprint``, a long with the 64 bits, of every whole text."""

    def find(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            own = np.array([fingerprint(t, shingle_words) for t in table.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([table.column(0), pa.array(own.view(np.int64))], ["id", "fingerprint"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
            .mapInArrow(find, f"id {kind}, fingerprint long").withColumnRenamed("id", id_column))


def spanning_links(prints: np.ndarray, most_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one key's prints, fewer than there are prints."""
    links, rest = [], prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier[-1]) <= most_bits
            found, rest = rest[near], rest[~near]
            links.append((np.full(len(found), frontier.pop()), found))
            frontier.extend(found)
    return links


def _links(keyed: DataFrame, most_bits: int) -> DataFrame:
    """(a, b): links within the rows of each key."""

    def link(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for table in (*tables, None):
            if table is not None:
                key = np.concatenate([key, table.column(0).to_numpy()])
                prints = np.concatenate([prints, table.column(1).to_numpy().view(np.uint64)])
            # The last key of a batch may go on in the next one.
            whole = len(key) if table is None else int(np.searchsorted(key, key[-1])) if len(key) else 0
            starts = np.flatnonzero(np.r_[True, key[1:whole] != key[:whole - 1]]) if whole else np.zeros(0, np.int64)
            sizes = np.diff(np.r_[starts, whole])
            first = starts[sizes == 2]
            near = np.bitwise_count(prints[first] ^ prints[first + 1]) <= most_bits
            links = [(prints[first[near]], prints[first[near] + 1])]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                links += spanning_links(prints[start:start + size], most_bits)
            key, prints = key[whole:], prints[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*links)], ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = MOST_BITS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The id column, ``fingerprint`` (long) and ``component_id``, the smallest id of the group.

    Texts are lower-cased (A-Z) and split at ASCII white space; texts whose
    fingerprints differ in at most ``most_bits`` bits are linked, and groups are
    what links connect. A text without words has fingerprint 0 and is linked like
    any other; a missing text counts as empty. Equal fingerprints are compared
    once, so copies cost nothing. Rows with a missing id take part; a group of
    them alone has no smallest id. An empty table gives no rows.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"keys are made for up to {MOST_BITS} differing bits")
    own = cut_lineage(fingerprints(docs, shingle_words, id_column, text_column))
    known = own.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))

    def spread(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            prints = table.column(0).to_numpy()
            rows, keys = fuzzy_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], ["key", "fingerprint"])

    keyed = known.select("fingerprint").mapInArrow(spread, "key long, fingerprint long")
    groups = connected_components(_links(keyed, most_bits))
    rooted = known.join(groups, known.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "component").select("fingerprint", "component_id")
    return own.join(named, "fingerprint").select(id_column, "fingerprint", "component_id")
