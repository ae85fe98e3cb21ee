"""Find the windows of a text that also start in a document with a smaller id.

A window is a fixed number of units (bytes or words). Of all short runs inside a
window, the one with the smallest hash is its anchor, so equal windows have equal
anchors. Neighbouring windows mostly share theirs, and together form a segment.

0. Whole copies of an earlier text are marked and take no further part.
1. Anchors that occur in one document only are set aside: their windows cannot
   repeat. Anchors travel as packed arrays, one per task and bucket.
2. Segments with the remaining anchors are gathered by anchor, equal ones once.
3. Where an anchor has different segments, a search finds their common windows.
4. Segments of an anchor that very many documents have are not gathered. Spark
   groups their windows one by one, so no task holds what grows with the corpus.

What a task can settle by itself never travels: of equal segments within a batch
of documents, only the one with the smallest id does. A passage that a third of
all documents hold thus sends one row per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import utf8
from tessera.llm.words import sliding_min

BUCKETS = 1024
NO_ID = (1 << 63) - 1  # a missing id counts as larger than all others
# Segments are searched in groups of about this many bytes.
SEARCH_BYTES = 1 << 18
# Segments of an anchor that more documents have than this are never searched together.
CROWD = 1 << 14


class Units(Protocol):
    """How a text is cut into units."""

    window: int
    run: int

    def split(self, text: bytes) -> bytes | list[bytes]:
        """The units of a text."""

    def run_hashes(self, units: bytes | list[bytes]) -> np.ndarray:
        """A hash of every run of ``run`` units."""

    def join(self, units: bytes | list[bytes]) -> bytes:
        """Units as bytes that are equal only for equal units."""


# Finds, in segments given with the ids of their documents, ranges of windows that
# a segment with a smaller id holds: (segment, first window, number of windows).
Search = Callable[[list[bytes], np.ndarray], list[tuple[int, int, int]]]


def segments(units: Units, split: bytes | list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of every segment."""
    anchors = sliding_min(units.run_hashes(split), units.window - units.run + 1)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.zeros(0, np.int64)
    # 32 bits of the hash within one of the buckets; a chance match costs a search, no more.
    found = anchors[starts]
    return (found % np.uint64(BUCKETS) << np.uint64(32)) | (found >> np.uint64(32)), starts, np.diff(np.r_[starts, len(anchors)])


def _batch(columns: dict[str, np.ndarray | pa.Array | list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def _groups(keys: np.ndarray) -> Iterator[slice]:
    """Slices of equal neighbours."""
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(0, np.int64)
    yield from map(slice, cuts[:-1].tolist(), cuts[1:].tolist())


def _packed(buckets: np.ndarray, anchors: np.ndarray, owners: np.ndarray, known: bool = False) -> pa.RecordBatch:
    """A row for each run of equal buckets. An anchor in its own bucket needs half its bits only."""
    parts = list(_groups(buckets))
    sent = anchors if known else anchors.astype(np.uint32)
    return _batch({"bucket": pa.array([int(buckets[p.start]) for p in parts], pa.int32()), "known": pa.array([known] * len(parts), pa.bool_()),
                   "anchors": pa.array([sent[p].tobytes() for p in parts], pa.binary()),
                   "owners": pa.array([owners[p].tobytes() for p in parts], pa.binary())})


def _unpacked(tables: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    for table in tables:
        for bucket, known, anchors, owners in zip(*(c.to_pylist() for c in table.columns)):
            if known:
                anchors = np.frombuffer(anchors, np.uint64)
            else:
                anchors = np.frombuffer(anchors, np.uint32) | np.uint64(bucket << 32)
            yield known, anchors, np.frombuffer(owners, np.uint32)


def _copies(docs: DataFrame) -> DataFrame:
    """(row, copied): ids of documents whose whole text stands under a smaller id."""
    slim = docs.select("id", "row", F.md5("text").alias("digest"))
    firsts = slim.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("last_id > first_id")
    return slim.join(firsts, "digest").filter("id > first_id").groupBy("row").agg(F.collect_set("id").alias("copied"))


def _shared_anchors(docs: DataFrame, units: Units) -> tuple[DataFrame, DataFrame]:
    """(row, anchors): packed anchors of each document that other documents have too; (anchor): those of a crowd."""

    def pack(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, table in enumerate(tables):
            anchors = [np.unique(segments(units, units.split(text))[0]) for text in table.column(2).to_pylist()]
            owners = np.repeat(table.column(1).to_numpy().astype(np.uint32), [len(a) for a in anchors])
            anchors = np.concatenate(anchors) if anchors else np.zeros(0, np.uint64)
            order = np.argsort(anchors, kind="stable")
            anchors, owners = anchors[order], owners[order]
            first = np.r_[True, anchors[1:] != anchors[:-1]][:len(anchors)]
            alone = first & np.r_[first[1:], True][:len(anchors)]
            # Shared within this batch: known already. One of them tells other batches, with twice the
            # number of its documents in place of an owner; owners are odd.
            counts = np.diff(np.r_[np.flatnonzero(first), len(anchors)])
            yield _packed(np.full(len(anchors), number % BUCKETS)[~alone], anchors[~alone], owners[~alone], known=True)
            yield _packed((anchors >> np.uint64(32)).astype(np.int64)[first], anchors[first], np.where(alone[first], owners[first], 2 * counts).astype(np.uint32))

    def answer(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = []
        for known, anchors, owners in _unpacked(tables):
            if known:
                order = np.argsort(owners % BUCKETS, kind="stable")
                yield _packed((owners % BUCKETS).astype(np.int64)[order], anchors[order], owners[order], known=True)
            else:
                met.append((anchors, owners))
        if met:
            anchors, owners = map(np.concatenate, zip(*met))
            order = np.argsort(anchors, kind="stable")
            anchors, owners = anchors[order], owners[order]
            same = anchors[1:] == anchors[:-1]
            wanted = np.flatnonzero((np.r_[same, False] | np.r_[False, same]) & (owners % 2 == 1))
            wanted = wanted[np.argsort(owners[wanted] % BUCKETS, kind="stable")]
            yield _packed((owners % BUCKETS).astype(np.int64)[wanted], anchors[wanted], owners[wanted], known=True)
            starts = np.flatnonzero(np.r_[True, ~same][:len(anchors)])
            if len(starts):
                crowded = starts[np.add.reduceat(np.where(owners % 2 == 1, 1, owners // 2).astype(np.int64), starts) > CROWD]
                yield _packed((anchors[crowded] >> np.uint64(32)).astype(np.int64), anchors[crowded], owners[crowded])

    def gather(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if met := [(anchors, owners) for known, anchors, owners in _unpacked(tables) if known]:
            anchors, owners = map(np.concatenate, zip(*met))
            order = np.argsort(owners, kind="stable")
            anchors, owners = anchors[order], owners[order].astype(np.int64)
            parts = list(_groups(owners))
            yield _batch({"row": owners[[p.start for p in parts]] if parts else owners,
                          "anchors": pa.array([anchors[p].tobytes() for p in parts], pa.binary())})

    def crowds(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for known, anchors, _ in _unpacked(tables):
            if not known:
                yield _batch({"anchor": anchors.astype(np.int64)})

    packed = "bucket int, known boolean, anchors binary, owners binary"
    answers = docs.mapInArrow(pack, packed).repartition("bucket").mapInArrow(answer, packed).repartition("bucket")
    return answers.mapInArrow(gather, "row long, anchors binary"), answers.mapInArrow(crowds, "anchor long")


def _candidates(docs: DataFrame, shared: DataFrame, units: Units) -> DataFrame:
    """Segments with shared anchors: (anchor, id, row, first, windows, units); no units: known to repeat."""

    def cut(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            ids, rows = (table.column(c).to_pylist() for c in (0, 1))
            found, smallest = [], {}
            for i, (text, wanted) in enumerate(zip(table.column(2).to_pylist(), table.column(3).to_pylist())):
                split = units.split(text)
                anchors, firsts, counts = segments(units, split)
                hit = np.isin(anchors, np.frombuffer(wanted, np.uint64))
                for anchor, first, count in zip(anchors[hit].tolist(), firsts[hit].tolist(), counts[hit].tolist()):
                    data = units.join(split[first:first + count + units.window - 1])
                    found.append((anchor, ids[i], rows[i], first, count, data))
                    if smallest.setdefault(data, ids[i]) > ids[i]:
                        smallest[data] = ids[i]
            sent: list[tuple] = []
            for anchor, id_, row, first, count, data in found:
                if smallest[data] == id_:
                    sent.append((anchor, id_, row, first, count, data))
                elif sent and sent[-1][5] is None and sent[-1][2] == row and sum(sent[-1][3:5]) == first:
                    sent[-1] = (*sent[-1][:4], sent[-1][4] + count, None)
                else:
                    sent.append((anchor, id_, row, first, count, None))
            columns = zip(*sent) if sent else ([],) * 6
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["anchor", "id", "row", "first", "windows", "units"])

    return (docs.join(shared, "row").select("id", "row", "text", "anchors")
            .mapInArrow(cut, "anchor long, id long, row long, first int, windows int, units binary"))


def _placed(candidates: DataFrame, crowds: DataFrame) -> DataFrame:
    """(place, id, row, first, windows, units, crowded): segments that a search compares have a common place."""
    # There is at most one such anchor to CROWD documents that have it, so they fit a broadcast.
    marked = candidates.join(F.broadcast(crowds.withColumn("crowded", F.lit(True))), "anchor", "left")
    crowded = F.col("units").isNotNull() & F.coalesce("crowded", F.lit(False))
    # What is known already needs no meeting.
    place = F.when(F.col("units").isNull() | crowded, F.xxhash64("row", "first")).otherwise(F.col("anchor"))
    return marked.select(place.alias("place"), "id", "row", "first", "windows", "units", crowded.alias("crowded")).repartition("place")


def _grouped(placed: DataFrame, units: Units) -> DataFrame:
    """The same as ``_settled``, for the segments of crowds: a row for each window."""

    def spread(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            table = table.filter(table.column("crowded"))
            for part in (table.slice(at, 500) for at in range(0, len(table), 500)):
                windows, at, firsts = [], [], []
                for i, (first, count, data) in enumerate(zip(*(part.column(c).to_pylist() for c in ("first", "windows", "units")))):
                    split = units.split(data)
                    windows += [units.join(split[j:j + units.window]) for j in range(count)]
                    at += [i] * count
                    firsts += range(first, first + count)
                yield _batch({"window": pa.array(windows, pa.binary()), "id": part.column("id").take(pa.array(at)),
                              "row": part.column("row").take(pa.array(at)), "first": pa.array(firsts, pa.int32())})

    windows = placed.mapInArrow(spread, "window binary, id long, row long, first int")
    smallest = windows.groupBy("window").agg(F.min("id").alias("first_id"))
    return windows.join(smallest, "window").filter("first_id < id").select("id", "row", "first", F.lit(1).alias("windows"))


def _settled(placed: DataFrame, search: Search) -> DataFrame:
    """(id, row, first, windows): ranges of windows that start in a document with a smaller id."""

    def settle(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
            id_, row, first, windows = np.array(found, np.int64).reshape(-1, 4).T
            return _batch({"id": id_, "row": row, "first": first.astype(np.int32), "windows": windows.astype(np.int32)})

        def searched(waiting: list[tuple[bytes, list]]) -> list[tuple[int, int, int, int]]:
            waiting.sort(key=lambda w: w[1][0][0])
            ids = np.array([holders[0][0] for _, holders in waiting], np.int64)
            return [(id_, row, start + first, count) for s, first, count in search([w[0] for w in waiting], ids)
                    for id_, row, start, _ in waiting[s][1]]

        # Segments of the current anchor, in the order of ids: those of the first document that has them.
        anchor, own, waiting, size = None, {}, [], 0
        for table in _and_end(tables):
            out = []
            rows = [(None,) * 6] if table is None else zip(*(c.to_pylist() for c in table.filter(pc.invert(table.column("crowded"))).columns[:6]))
            for place, id_, row, first, windows, data in rows:
                if place != anchor or table is None:
                    if len(own) > 1:
                        waiting += own.items()
                        size += sum(map(len, own))
                    anchor, own = place, {}
                    if size > SEARCH_BYTES or table is None:
                        out += searched(waiting) if waiting else []
                        waiting, size = [], 0
                if table is None:
                    break
                if data is None:
                    out.append((id_, row, first, windows))
                    continue
                holders = own.setdefault(data, [])
                if holders and holders[0][0] < id_:
                    out.append((id_, row, first, windows))
                else:
                    holders.append((id_, row, first, windows))
            yield result(out)

    return placed.sortWithinPartitions("place", "id").mapInArrow(settle, "id long, row long, first int, windows int")


def _and_end(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from tables
    yield None


def with_repeats(docs: DataFrame, units: Units, search: Search, id_column: str, text_column: str) -> DataFrame:
    """(id, text, repeats, copy): every document with its ranges (first, windows) of windows that start in one with a smaller id.

    ``copy`` marks a text that stands whole under a smaller id, and has no ranges.

    Documents with equal ids never count against each other. A missing id is
    larger than all others; a missing text is empty.
    """
    id_ = F.col(id_column).cast("long")
    # A short hash stands for a document in joins. Where two share one, they get
    # each other's anchors, which costs a little; ids keep their results apart.
    row = F.xxhash64(id_, F.col(text_column)).bitwiseAND(F.lit((1 << 32) - 1)).bitwiseOR(F.lit(1))  # 0 means none
    keyed = docs.select(F.coalesce(id_, F.lit(NO_ID)).alias("id"), row.alias("row"), utf8(text_column).alias("text"))
    copy = F.coalesce(F.array_contains("copied", F.col("id")), F.lit(False))
    marked = keyed.join(_copies(keyed), "row", "left").select("id", "row", "text", copy.alias("copy"))
    firsts = marked.filter(~F.col("copy")).drop("copy")
    shared, crowds = _shared_anchors(firsts, units)
    placed = _placed(_candidates(firsts, shared, units), crowds)
    found = _settled(placed, search).union(_grouped(placed, units)).groupBy("row").agg(F.collect_list(F.struct("id", "first", "windows")).alias("repeats"))
    return marked.join(found, "row", "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("id"), "text",
        F.filter("repeats", lambda r: r.getField("id") == F.col("id")).alias("repeats"), "copy")


def kept_units(count: int, window: int, repeats: list[dict] | None, copy: bool) -> np.ndarray:
    """Which of a text's units no repeated window covers."""
    if copy and count >= window:
        return np.zeros(count, bool)
    change = np.zeros(count + 1, np.int64)
    if repeats:
        first = np.array([r["first"] for r in repeats])
        np.add.at(change, first, 1)
        np.add.at(change, first + [r["windows"] + window - 1 for r in repeats], -1)
    return np.cumsum(change)[:count] == 0
