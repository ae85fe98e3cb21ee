"""Groups documents that share nearly all of their word shingles.

Two sets that overlap in t shingles share at least k of them within their first
|set| - t + k, in any order that both follow. A longer prefix thus gives a
stronger test, and takes more work. This is used twice, both times without loss:

* All documents are tested by short prefixes in hash order. Whoever shares too few
  of them with others, whichever these are, has no partner and drops out.
* The rest order their shingles from rare to common. Each document then picks how
  many matches it asks for by the candidates it must expect, from the number of
  documents that hold each shingle. A pair must share as many shingles as the
  less demanding of the two asks for, and is then compared in full.

Large groups of near copies would give all their pairs. So documents with much
held shingles are first compared with a few others that share much of their
prefix, drawn anew each time from the largest group so far. What is linked in this
way is one group, and in the end only pairs between groups are looked at. Near copies
that are just not near enough stay apart; where they crowd, a short sketch of each set
tells that two differ too much before they become a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored, utf8
from tessera.llm.components import connected_components
from tessera.llm.words import LOWER, run_hashes, word_hashes

PERCENT = 90
SHINGLE_WORDS = 3
MOST_MATCHES = 16
CROWD = 32  # holders of a shingle from which on few of them are compared first
PARTNERS = (1, 8)  # how many, time after time
SKETCH_NUMBERS = 8  # of 64 bits each


def shingles(text: bytes, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle."""
    hashes = word_hashes(text.translate(LOWER).split())
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def least_overlap(size, percent: int):
    """The fewest shingles that a set of this size shares with a set it is linked to (number, array or column)."""
    whole = size * percent + 99
    return F.floor(whole / 100) if isinstance(size, Column) else whole // 100


def first_matches(size):
    """How many matches the first test asks for: a twentieth of the set, which makes its prefix half as long again."""
    return F.greatest(F.lit(1), F.floor(size / 20)) if isinstance(size, Column) else max(1, size // 20)


def matches_to_ask(holders: np.ndarray, size: int, least: int) -> int:
    """The number of matches that makes the expected work least.

    ``holders`` counts the documents with each shared shingle, rare ones first. A
    prefix brings up a document for each holder; of these, one in ``k`` at most
    has k matches and is compared in full, which costs as much as its size.
    """
    k = np.arange(1, min(least, MOST_MATCHES) + 1)
    others = np.cumsum(holders - 1)[len(holders) - least + k - 1]
    return int(k[np.argmin(k + others + size * (others / k))])


def sketch(codes: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of the set's shingles fall on them.

    A shingle that only one of two sets has changes one bit, so their sketches
    never differ in more bits than the sets do in shingles.
    """
    odd = np.bincount(codes.view(np.uint64) % np.uint64(64 * SKETCH_NUMBERS), minlength=64 * SKETCH_NUMBERS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _all_sets(docs: DataFrame, id_column: str, text_column: str, percent: int, words: int) -> DataFrame:
    """Per row: ``place`` (a number of its own), id, digest of its text, set size, digest of the set and the first test's prefix."""

    def find(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            sizes, digests, prefixes = [], [], []
            for text in table.column(2):
                own = shingles(text.as_py(), words)
                sizes.append(n := len(own))
                digests.append(blake2b(own.tobytes(), digest_size=16).digest())
                prefixes.append(own[:n - least_overlap(n, percent) + first_matches(n)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [table.column(0), table.column(1), pa.array(sizes), pa.array(digests), pa.array(prefixes, pa.list_(pa.int64()))],
                ["id", "text_key", "size", "digest", "prefix"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.unhex(F.md5(utf8(text_column))).alias("text_key"), utf8(text_column).alias("text"))
    found = rows.mapInArrow(find, f"id {kind}, text_key binary, size long, digest binary, prefix array<long>")
    return stored(found.withColumn("place", F.monotonically_increasing_id()))


def _shared(listed: DataFrame) -> DataFrame:
    """(place, size, shingle) rows with ``holders``, where another set holds the shingle too."""
    holders = listed.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    return listed.join(holders, "shingle")


def _linked(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The (a, b) of which the sets overlap enough."""

    def compare(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            keep = []
            for x, y in zip(table.column(2), table.column(3)):
                x, y = shingles(x.as_py(), words), shingles(y.as_py(), words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield table.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(texts.select(F.col("place").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("place").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _prefixes(texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The rows (shingle, place, size, held, level, asked, sketch) by which sets find each other.

    ``held`` counts the set's shingles that others hold too, the most it can share;
    ``level`` is the number of matches from which on the shingle is in the prefix.
    ``sketch`` is that of the held shingles, and empty where few hold the row's shingle.
    """

    def spread(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            for place, text in zip(table.column(0).to_pylist(), table.column(1)):
                own = shingles(text.as_py(), words)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), x)) for x in (place, len(own))] + [pa.array(own.view(np.int64))],
                                                 ["place", "size", "shingle"])

    def choose(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            parts, sketches, lengths = [], [], [[0]]
            for place, size, shared in zip(table.column(0).to_pylist(), table.column(1).to_pylist(), table.column(2)):
                holders, codes = (f.to_numpy(zero_copy_only=False) for f in shared.values.flatten())
                order = np.lexsort((codes, holders))
                least = least_overlap(size, percent)
                # Shingles of its own come first in the order and find nobody.
                asked = matches_to_ask(holders[order], size, least)
                n = len(codes) - least + asked
                level = np.maximum(1, np.arange(1, n + 1) - (n - asked))
                parts.append(np.stack([codes[order[:n]], np.full(n, place), np.full(n, size), np.full(n, len(codes)), level, np.full(n, asked)]))
                crowded = holders[order[:n]] > CROWD
                sketches.append(np.tile(sketch(codes), crowded.sum()))
                lengths.append(SKETCH_NUMBERS * crowded)
            if parts:
                drawn = pa.ListArray.from_arrays(np.cumsum(np.concatenate(lengths)).astype(np.int32), np.concatenate(sketches))
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(parts, axis=1)), drawn],
                                                 ["shingle", "place", "size", "held", "level", "asked", "sketch"])

    listed = texts.select("place", "text").mapInArrow(spread, "place long, size long, shingle long")
    own = _shared(listed).groupBy("place", "size").agg(F.collect_list(F.struct("holders", "shingle")).alias("shared"))
    able = own.filter(F.size("shared") >= least_overlap(F.col("size"), percent))
    return able.mapInArrow(choose, "shingle long, place long, size long, held long, level long, asked long, sketch array<long>")


def _with_groups(prefixes: DataFrame, links: DataFrame | None) -> DataFrame:
    """``prefixes`` with ``group``, what links connect."""
    if links is None:
        return prefixes.withColumn("group", F.col("place"))
    groups = connected_components(links).withColumnRenamed("node", "place")
    return prefixes.join(groups, "place", "left").withColumn("group", F.coalesce("component", "place")).drop("component")


def _with_largest(own: DataFrame, partners: int = 0) -> DataFrame:
    """The rows outside the largest group of their shingle, with that group, its ``partners`` and the shingle's ``holders``."""
    drawn = [F.min_by("place", F.xxhash64("place", F.lit(i))).alias(f"drawn{i}") for i in range(partners)]
    counts = own.groupBy("shingle", "group").agg(F.count("*").alias("n"), *drawn)
    groups = counts.groupBy("shingle").agg(F.max_by(F.struct("group", F.array(*(f"drawn{i}" for i in range(partners))).alias("partners")),
                                                    F.struct("n", "group")).alias("top"), F.sum("n").alias("holders"), F.count("*").alias("groups"))
    largest = groups.filter("groups > 1").select("shingle", F.col("top.group").alias("largest"), "top.partners", "holders")
    return own.join(largest, "shingle").filter("group != largest")


def _few_partners(own: DataFrame, partners: int) -> DataFrame:
    """(a, b): sets with much held shingles, and the few of each shingle's largest group that come up most often.

    A set's candidates are counted where they are gathered, so that a large group
    gives no row for every shingle and candidate.
    """

    def choose(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables:
            best = []
            for met in table.column(1):
                places, times = np.unique(met.values.flatten().to_numpy(), return_counts=True)
                best.append(places[np.lexsort((places, times))[::-1][:partners]])
            a = np.repeat(table.column(0).to_numpy(), [len(b) for b in best])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(np.concatenate([np.empty(0, np.int64), *best]), pa.int64())], ["a", "b"])

    met = _with_largest(own, partners).filter(F.col("holders") > CROWD)
    return met.groupBy(F.col("place").alias("a")).agg(F.collect_list("partners").alias("met")).mapInArrow(choose, "a long, b long")


def _between_groups(own: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets of different groups that share enough of their prefixes.

    Of each shingle's largest group, only pairs with the others are made, and none of
    sets whose sketches differ in more bits than linked sets do in held shingles.
    """
    differing = " + ".join(f"bit_count(get(a.sketch, {i}) ^ get(b.sketch, {i}))" for i in range(SKETCH_NUMBERS))
    met = _with_largest(own).drop("partners", "holders").alias("a").join(own.alias("b"), F.expr(
        f"a.shingle = b.shingle and a.group != b.group and (b.group = a.largest or a.place < b.place) "
        f"and {100 + percent} * least(a.held, b.held) >= {percent} * (a.size + b.size) and greatest(a.level, b.level) <= least(a.asked, b.asked) "
        f"and {100 + percent} * (a.held + b.held - coalesce({differing}, 0)) >= {2 * percent} * (a.size + b.size)"))
    pairs = met.groupBy(F.least("a.place", "b.place").alias("a"), F.greatest("a.place", "b.place").alias("b"))
    return pairs.agg(F.count("*").alias("n"), F.min(F.least("a.asked", "b.asked")).alias("asked")).filter("n >= asked").select("a", "b")


def similar_documents(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Texts are lower-cased (A-Z) and split at ASCII white space. Two are linked if
    they share ``percent`` of their distinct shingles, or more. Equal sets are
    compared once. A missing text, or one without words, has no shingles and no
    links. Rows with a missing id take part, but name no group. Repeated rows give
    equal results, and an empty table gives no rows.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    rows = _all_sets(docs, id_column, text_column, percent, shingle_words)
    groups = rows.filter("size > 0").groupBy("digest").agg(F.min(F.struct("place", "id", "text_key")).alias("first"), F.min("id").alias("first_id"))
    firsts = groups.select("first.*")

    listed = rows.join(firsts.select("place"), "place", "left_semi").select("place", "size", F.explode("prefix").alias("shingle"))
    able = _shared(listed).groupBy("place", "size").agg(F.count("*").alias("n")).filter(F.col("n") >= first_matches(F.col("size")))
    wanted = firsts.join(able.select("place"), "place", "left_semi")
    all_texts = docs.select(F.col(id_column).alias("own_id"), F.unhex(F.md5(utf8(text_column))).alias("own_key"), utf8(text_column).alias("text"))
    texts = stored(all_texts.join(wanted, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_key") == F.col("text_key")))
                        .dropDuplicates(["own_id", "own_key"]).select("place", "text"))

    prefixes = stored(_prefixes(texts, percent, shingle_words))
    links = None
    for partners in PARTNERS:
        found = stored(_linked(_few_partners(_with_groups(prefixes, links), partners), texts, percent, shingle_words))
        links = found if links is None else links.unionAll(found)
    more = _linked(_between_groups(stored(_with_groups(prefixes, links)), percent), texts, percent, shingle_words)
    found = connected_components(links.unionAll(more)).withColumnRenamed("node", "place")

    named = groups.select("digest", "first.place", "first_id").join(found, "place", "left").withColumn("component", F.coalesce("component", "place"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("digest", "component_id")
    return rows.join(named, "digest", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
