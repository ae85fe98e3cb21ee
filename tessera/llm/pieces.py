"""Encode and decode texts with a SentencePiece model on the tokenizers library.

The model file is a protobuf message. Its pieces, scores, normaliser and
options are read from it and put together again as a ``tokenizers`` pipeline,
whose batches run on several threads. Unigram models keep their scores; for
BPE models the merges are found by splitting every piece into two known ones.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, normalizers
from tokenizers.models import BPE, Unigram

from tessera.llm.common import utf8

SPACE = "▁"  # marks a space inside pieces
# Field numbers of the model message and of the messages inside it.
PIECES, TRAINER, NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, SUFFIX_SPACE = 3, 24
CHARACTER_MAP, DUMMY_PREFIX, EXTRA_SPACES = 2, 3, 4
UNIGRAM, BPE_MODEL = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
# Texts are handed to the library in batches of about this many bytes.
BATCH_BYTES = 1 << 20
# The words whose pieces a task remembers, before it starts anew.
KNOWN_WORDS = 500_000


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        size = {0: 0, 1: 8, 2: None, 5: 4}[tag & 7]
        if size == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if size is None else size
        yield tag >> 3, data[at:at + size]
        at += size


@dataclass
class PieceModel:
    """What a model file says about its pieces and how it treats text."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    character_map: bytes = b""
    dummy_prefix: bool = True
    drop_extra_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in message_fields(data):
            if number == PIECES:
                own = dict(message_fields(value))
                score = struct.unpack("<f", own.get(PIECE_SCORE, bytes(4)))[0]
                model.pieces.append((own[PIECE_TEXT].decode(), score, own.get(PIECE_TYPE, NORMAL)))
            elif number == TRAINER:
                own = dict(message_fields(value))
                model.kind = own.get(MODEL_TYPE, UNIGRAM)
                if own.get(SUFFIX_SPACE):
                    raise ValueError("models that mark spaces at the end of words are not supported")
            elif number == NORMALISER:
                own = dict(message_fields(value))
                model.character_map = own.get(CHARACTER_MAP, b"")
                model.dummy_prefix = bool(own.get(DUMMY_PREFIX, 1))
                model.drop_extra_spaces = bool(own.get(EXTRA_SPACES, 1))
        if model.kind not in (UNIGRAM, BPE_MODEL):
            raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
        return model

    def _merges(self, ids: dict[str, int]) -> list[tuple[str, str]]:
        found = []
        for text, score, kind in self.pieces:
            if kind == NORMAL:
                found += [(-score, ids[text], ids[text[:i]], text[:i], text[i:]) for i in range(1, len(text))
                          if text[:i] in ids and text[i:] in ids]
        return [(left, right) for *_, left, right in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        """The same encoder, decoder and normaliser as a ``tokenizers`` pipeline."""
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        by_bytes = any(kind == BYTE for _, _, kind in self.pieces)
        if self.kind == UNIGRAM:
            tokenizer = Tokenizer(Unigram([(t, s) for t, s, _ in self.pieces], unknown, by_bytes))
        else:
            vocabulary = {t: i for i, (t, _, _) in enumerate(self.pieces)}
            mergeable = {t: i for i, (t, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
            tokenizer = Tokenizer(BPE(vocabulary, self._merges(mergeable), unk_token=self.pieces[unknown][0],
                                      fuse_unk=True, byte_fallback=by_bytes))
        steps = [normalizers.Precompiled(self.character_map)] if self.character_map else []
        if self.drop_extra_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(SPACE)] * self.dummy_prefix + [normalizers.Replace(" ", SPACE)]
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.add_tokens([AddedToken(t, normalized=False) for t, _, kind in self.pieces if kind == USER_DEFINED])
        tokenizer.decoder = decoders.Sequence(
            [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
            + [decoders.Strip(" ", 1, 0)] * self.dummy_prefix)
        return tokenizer


class Codec:
    """Encodes and decodes texts, remembering the pieces of words it has seen.

    Where no piece of the model reaches over the start of a word, a word has the
    same pieces in every text, so only new words go to the tokenizer, many in one
    string. Words are remembered without the one space mark that most start
    with; any other stretch of text is remembered whole, behind an extra mark.
    """

    def __init__(self, model: PieceModel):
        self.tokenizer = model.tokenizer()
        self.normalise = self.tokenizer.normalizer.normalize_str
        self.tokenizer.normalizer = None
        self.dummy_prefix = model.dummy_prefix
        self.known: dict[str, bytes] = {}
        own = [t for t, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)]
        apart = SPACE in own and not any(SPACE in t.lstrip(SPACE) for t in own)
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+").findall
        self.plain = apart and model.dummy_prefix and not model.character_map and not model.drop_extra_spaces
        self.written = [bytes([int(t[3:5], 16)]) if kind == BYTE else t.replace(SPACE, " ").encode()
                        for t, _, kind in model.pieces]
        self.first = np.array([t.startswith(SPACE) for t, _, _ in model.pieces])

    def _keys(self, text: str) -> list[str]:
        if not text:
            return []
        if self.plain and "  " not in text and SPACE not in text and text[0] != " " != text[-1]:
            return text.split(" ")
        return [s[1:] if len(s) > 1 and s.rfind(SPACE) == 0 else SPACE + s
                for s in self.stretches(self.normalise(text))]

    def _learn(self, keys: list[str]) -> None:
        """Encode new words, joined, and part their ids again where pieces start with the mark."""
        for key, found in zip(rest := [k for k in keys if k[0] == SPACE],
                              self.tokenizer.encode_batch_fast([k[1:] for k in rest], add_special_tokens=False)):
            self.known[key] = np.array(found.ids, np.int32).tobytes()
        words = [k for k in keys if k[0] != SPACE]
        groups = [words[i:i + 1000] for i in range(0, len(words), 1000)]
        joined = [SPACE + SPACE.join(group) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
            ids = np.array(found.ids, np.int32)
            cuts = (np.flatnonzero(self.first[ids]) * ids.itemsize).tolist()
            data = ids.tobytes()
            self.known.update(zip(group, map(data.__getitem__, map(slice, cuts, [*cuts[1:], len(data)]))))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. An empty text has none."""
        split = [self._keys(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn(list(set().union(*split).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, keys)), np.int32) for keys in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that the pieces spell, without the space put before the text."""
        text = b"".join(map(self.written.__getitem__, ids.tolist()))
        return text[1:] if self.dummy_prefix and text[:1] == b" " else text


def batches(sizes: list[int], limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Neighbouring items in slices of about ``limit`` bytes, one item at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_texts(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text, and whether decoding them gives the text back.

    Returns the id column, ``token_ids``, ``n_tokens`` and ``restored``, which is
    true if the decoded ids equal the text. It is false where the model's
    normaliser changes the text or a character has no piece. A missing or empty
    text has no tokens. Rows may repeat and other columns are not read. The
    model's bytes go to every task; a model file is a few MB at any corpus size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(PieceModel.parse(shared.value))
        for table in tables:
            for part in batches(pc.binary_length(table.column(1)).to_pylist()):
                rows = table.slice(part.start, part.stop - part.start)
                texts = rows.column(1).to_pylist()
                ids = codec.encode([t.decode("utf-8", "replace") for t in texts])
                sizes = np.array([len(x) for x in ids], np.int32)
                lists = pa.ListArray.from_arrays(np.r_[0, sizes.cumsum()].astype(np.int32), np.concatenate(ids))
                restored = [codec.decode(x) == t for x, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), lists, pa.array(sizes), pa.array(restored)],
                    ["id", "token_ids", "n_tokens", "restored"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    read = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    return (read.mapInArrow(encode, f"id {kind}, token_ids array<int>, n_tokens int, restored boolean")
            .withColumnRenamed("id", id_column))
