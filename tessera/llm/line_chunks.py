"""Remove runs of lines that occur elsewhere in the corpus, by overlapping chunks.

A chunk is two lines with a word in them that follow each other, and the blank
lines between them. One starts at every line, so what it holds depends on no other
line, and every repeated run of two or more lines consists of repeated chunks. Of
equal chunks the first one stays; the lines of the others go once their bytes have
been compared with it. A line that is repeated alone stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import utf8


def _worded(lines: list[bytes]) -> list[int]:
    """Places of the lines with a word in them."""
    return [i for i, line in enumerate(lines) if line and not line.isspace()]


def chunks(text: bytes) -> list[bytes]:
    """The chunk that starts at each line with a word in it, but the last."""
    lines = text.split(b"\n")
    places = _worded(lines)
    return [b"\n".join(lines[a:b + 1]) for a, b in zip(places, places[1:])]


def without(text: bytes, repeated: list[int]) -> tuple[bytes, int]:
    """The text without the lines of the numbered chunks, and how many lines went.

    Blank lines go with the line before them, or at the start with the one after.
    """
    lines = text.split(b"\n")
    gone = np.zeros(len(lines), bool)
    gone[repeated] = True
    gone[np.array(repeated, np.int64) + 1] = True
    owners = np.searchsorted(_worded(lines), np.arange(len(lines)), "right") - 1
    stays = ~gone[np.maximum(owners, 0)]
    return b"\n".join([line for line, s in zip(lines, stays.tolist()) if s]), int(len(lines) - stays.sum())


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All columns of ``docs``, with ``n_lines`` and ``n_removed_lines``, and repeated runs of lines cut from the text.

    Lines end at a newline. "First" means the smallest id, then the earliest
    line; missing ids come last. Rows that repeat an id and its text keep the
    same lines. A missing text stays missing and has no lines; a text whose lines
    all go becomes empty. Columns of the input with the two new names are
    replaced.
    """
    docs = docs.drop("n_lines", "n_removed_lines")
    row = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))
    keyed = docs.select(row.alias("row"), utf8(text_column).alias("text"))
    kind = keyed.schema["row"].dataType.simpleString()

    def find(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            own = [[xxhash.xxh3_128_digest(data) for data in chunks(text)] for text in table.column(1).to_pylist()]
            counts = [len(o) for o in own]
            high, low = np.frombuffer(b"".join([d for o in own for d in o]), np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [table.column(0).take(pa.array(np.repeat(np.arange(len(own)), counts))),
                 pa.array([n for c in counts for n in range(c)], pa.int32()), pa.array(high), pa.array(low)],
                ["row", "chunk", "high", "low"])

    found = keyed.mapInArrow(find, f"row {kind}, chunk int, high long, low long")
    firsts = (found.groupBy("high", "low").agg(F.min(F.struct("row", "chunk")).alias("first"), F.count("*").alias("n"))
              .filter("n > 1"))

    def read(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            at, found, data = [], [], []
            for i, (text, wanted) in enumerate(zip(table.column(1).to_pylist(), table.column(2).to_pylist())):
                own = chunks(text)
                at += [i] * len(wanted)
                found += wanted
                data += [own[w["chunk"]] for w in wanted]
            yield pa.RecordBatch.from_arrays(
                [table.column(0).take(pa.array(at, pa.int64())), pa.array([w["chunk"] for w in found], pa.int32()),
                 *(pa.array([w[c] for w in found], pa.int64()) for c in ("high", "low")), pa.array(data, pa.binary())],
                ["row", "chunk", "high", "low", "bytes"])

    wanted = firsts.groupBy("first.row").agg(F.collect_list(F.struct("first.chunk", "high", "low")).alias("wanted"))
    sources = (keyed.join(wanted, "row").select("row", "text", "wanted")
               .mapInArrow(read, f"row {kind}, chunk int, high long, low long, bytes binary")
               .groupBy("high", "low").agg(F.min(F.struct("row", "chunk", "bytes")).alias("first")))
    # A chunk that shares a line with the first one is no copy of it.
    later = F.struct("row", F.col("chunk") - 1) > F.struct("first.row", "first.chunk")
    copies = (found.join(sources, ["high", "low"]).filter(later)
              .groupBy("row").agg(F.collect_list(F.struct("chunk", "first.bytes")).alias("copies")))

    @F.arrow_udf("text string, n_lines int, n_removed_lines int")
    def cut(texts: pa.Array, copies: pa.Array) -> pa.Array:
        rows = []
        for text, known in zip(texts.to_pylist(), copies.to_pylist()):
            if text is None:
                rows.append({"text": None, "n_lines": 0, "n_removed_lines": 0})
                continue
            own, removed = chunks(text.encode()) if known else [], 0
            if repeated := [c["chunk"] for c in known or () if own[c["chunk"]] == c["bytes"]]:
                kept, removed = without(text.encode(), repeated)
            rows.append({"text": kept.decode() if removed else text, "n_lines": text.count("\n") + 1, "n_removed_lines": removed})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_removed_lines", pa.int32())]))

    whole = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    done = whole.join(copies, "row", "left").select("doc", cut(F.col("doc")[text_column], F.col("copies")).alias("cut"))
    return done.select(*(F.col("cut.text").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns),
                       "cut.n_lines", "cut.n_removed_lines")
