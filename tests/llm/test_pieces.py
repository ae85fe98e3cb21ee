import os

import pytest
import sentencepiece

from made_texts import passages_of
from tessera.llm.pieces import Codec, PieceModel, encode_texts

ODD = ["", " ", "  two  spaces \n", "<s> </s> <unk> <0x0A>", "▁ mark ▁▁a", "日本語 😀\t\x00", "y" * 3000, " " * 50]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_same_ids_and_texts_as_sentencepiece(model):
    texts = [t or "" for t in passages_of(1, 40, 300, 80)] + ODD
    peer, codec = sentencepiece.SentencePieceProcessor(model_proto=model), Codec(PieceModel.parse(model))
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == peer.encode(texts)
    assert [codec.decode(x).decode() for x in ids] == peer.decode([x.tolist() for x in ids])
    tokenizer = PieceModel.parse(model).tokenizer()
    found = tokenizer.encode_batch(texts[:-1], add_special_tokens=False)
    assert [e.ids for e in found if e.ids] == [x.tolist() for x in ids[:-1] if len(x)]


def test_every_row_is_encoded(frame, model):
    rows = encode_texts(frame([None, "", "a b", "a b", (None, "▁")]), model).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens > 0, r.restored) for r in rows) == [
        (False, 0, False, True), (False, 1, False, True), (False, 2, True, True), (False, 3, True, True),
        (True, 0, True, False)]
    assert encode_texts(frame(["a"]).filter("false"), model).collect() == []
