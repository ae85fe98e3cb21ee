import random

from made_texts import passages_of
from tessera.llm.periodic_runs import find_periodic_runs, periodic_runs


def _runs(words):
    """Try every period, longest stretches first, and keep the smallest period of each stretch."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    # A multiple of a period covers the same stretch.
    return sorted((i, n, q) for (i, n), q in found.items())


def _collapsed(words, runs):
    gone = {k for i, n, q in runs for k in range(i + q, i + n)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(4)
    for size in range(3000):
        words = []
        while len(words) < size % 90:
            piece = [rng.choice("ab" if size % 2 else "abcdefgh") for _ in range(rng.randrange(1, 9))]
            words += piece * rng.choice((1, 1, 2, 5, 7)) + piece[:rng.randrange(len(piece))]
        assert periodic_runs([w.encode() for w in words]) == _runs(words)


def test_whole_table(frame):
    texts = passages_of(21, 30, 40, 50) + ["ha " * 50_000, "a b " * 3 + "a", "a b c d " * 5 + "x " * 6, "one\ttwo\n" * 4 + "three"]
    rows = {r.doc_id: r for r in find_periodic_runs(frame(texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else _runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == _collapsed([w.decode() for w in words], runs)
    assert rows[len(texts) - 2].collapsed == "a b c d x"


def test_repeated_and_missing_rows(frame):
    docs = frame([(1, "no " * 9), (1, "no " * 9), (None, None)])
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in find_periodic_runs(docs).collect()) == [(0, 0, ""), (1, 1, "no"), (1, 1, "no")]
    assert find_periodic_runs(docs.filter("false")).collect() == []
