import hashlib
import random

import numpy as np

from made_texts import passages_of
from tessera.llm import relative_parse, repeats, run_length_index


def _kept(texts, window, split, join):
    """Compare every window with all windows of earlier texts."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        units = split(text or "")
        own = [join(units[j:j + window]) for j in range(len(units) - window + 1)]
        gone = {k for j, w in enumerate(own) if w in seen for k in range(j, j + window)}
        seen.update(own)
        kept = join([u for j, u in enumerate(units) if j not in gone])
        out[i] = len(units), len(gone), hashlib.sha256(kept).hexdigest()
    return out


def _bytes(text):
    return [bytes([b]) for b in text.encode()]


def test_bytes_match_a_full_comparison(frame):
    texts = [(t or "")[:3000] for t in passages_of(11, 70, 50, 60)] + ["ab" * 400, "xab" + "ba" * 300]
    rows = run_length_index.cut_repeated_bytes(frame(texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == _kept(texts, 50, _bytes, b"".join)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    assert sum(r.n_spans for r in rows) > 3


def test_words_match_a_full_comparison(frame):
    texts = passages_of(12, 70, 30, 160) + ["w " * 120, "q " + "w " * 90]
    rows = relative_parse.cut_repeated_words(frame(texts)).collect()
    expected = _kept(texts, 50, lambda t: t.encode().split(), b" ".join)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
    assert sum(r.n_removed for r in rows) > 500


def test_a_passage_of_many_documents_is_never_searched_whole(frame, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", 20, raising=False)
    monkeypatch.setattr(repeats, "SEARCH_BYTES", 0)
    rng = random.Random(8)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(240)]
    passage = " ".join(f"common{i}" for i in range(70))
    texts = [f"{a} {passage} {b}" for a, b in zip(own[::2], own[1::2])] + own[:5]
    for module, split, join in ((run_length_index, _bytes, b"".join), (relative_parse, lambda t: t.encode().split(), b" ".join)):
        search = module.earlier_windows

        def limited(segments, ids, window=50, search=search):
            assert len(segments) <= 20
            return search(segments, ids, window)

        monkeypatch.setattr(module, "earlier_windows", limited)
        cut = module.cut_repeated_bytes if module is run_length_index else module.cut_repeated_words
        rows = cut(frame(texts)).collect()
        assert {r.doc_id: (r[1], r.n_removed, r.kept_sha256) for r in rows} == _kept(texts, 50, split, join)


def test_repeated_and_missing_ids(frame):
    text = " ".join(f"word{i}" for i in range(80))
    docs = frame([(5, text), (5, text), (None, text), (None, text), (7, "start " + text), (8, None)])
    for cut in (run_length_index.cut_repeated_bytes, relative_parse.cut_repeated_words):
        rows = cut(docs).collect()
        assert sorted((r.doc_id or 99, r.n_removed > 0) for r in rows) == [
            (5, False), (5, False), (7, True), (8, False), (99, True), (99, True)]
        assert cut(docs.filter("false")).collect() == []


def test_index_and_parse_agree_with_plain_search():
    rng = random.Random(3)
    for _ in range(200):
        segments = list({"".join(rng.choice("ab") for _ in range(rng.randrange(4, 30))) for _ in range(rng.randrange(2, 9))})
        ids = np.sort(np.array([rng.randrange(6) for _ in segments]))
        expected = {(s, i) for s, own in enumerate(segments) for i in range(len(own) - 3)
                    if any(own[i:i + 4] in other and ids[o] < ids[s] for o, other in enumerate(segments))}
        found = run_length_index.earlier_windows([s.encode() for s in segments], ids, 4)
        assert {(s, i) for s, first, n in found for i in range(first, first + n)} == expected
        found = relative_parse.earlier_windows([" ".join(s).encode() for s in segments], ids, 4)
        assert {(s, i) for s, first, n in found for i in range(first, first + n)} == expected
