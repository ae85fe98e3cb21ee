import random
import re

from made_texts import passages_of
from tessera.llm import jaccard_join
from tessera.llm.jaccard_join import similar_documents


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _components(texts, percent=90):
    """Compare all pairs."""
    sets, label = [_shingles(t) for t in texts], list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and label[i] != label[j] and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((label[i], label[j]))
                label = [low if v == high else v for v in label]
    return {i: (len(x), label[i]) for i, x in enumerate(sets)}


def _varied(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def test_groups_match_all_pairs(frame):
    rng = random.Random(9)
    own = [" ".join(f"w{rng.randrange(3000)}" for _ in range(rng.choice((3, 9, 12, 40, 200, 400)))) for _ in range(40)]
    passage = " ".join(f"common{i}" for i in range(50))
    texts = own + [_varied(rng, rng.choice(own), rng.choice((0, 1, 2, 5, 9))) for _ in range(150)]
    texts += [f"{t} {passage}" for t in texts[::3]] + passages_of(3, 40, 60, 50) + ["One two", "one  TWO", "one"]
    # A chain of near copies, and one that many are near to.
    for _ in range(60):
        texts.append(_varied(rng, texts[-1] if len(texts) % 2 else own[5] + passage, 3))
    expected = _components(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(texts)).collect()} == expected
    assert len({c for _, c in expected.values()}) < len(texts) - 60


def test_near_copies_of_which_half_are_linked(frame, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 5)
    rng = random.Random(10)
    base = " ".join(f"w{i}" for i in range(100))
    texts = [_varied(rng, base, rng.choice((1, 1, 2, 3))) for _ in range(150)] + [_varied(rng, base, 9) for _ in range(40)]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame(texts)).collect()} == _components(texts)


def test_few_partners_are_chosen_without_a_row_for_each_candidate(spark, monkeypatch):
    """Of the largest group, those that come up for most shingles are partners."""
    monkeypatch.setattr(jaccard_join, "CROWD", 5)
    own = spark.createDataFrame([(s, p, 0 if p < 20 else p) for s in range(6) for p in (*range(20), 50, 51)], "shingle long, place long, group long")
    found = jaccard_join._few_partners(own, 3)
    pairs = {(r.a, r.b) for r in found.collect()}
    assert {a for a, _ in pairs} == {50, 51} and all(b < 20 for _, b in pairs) and len(pairs) in (2, 4, 6)
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_copies_that_are_not_linked_give_few_pairs(spark, monkeypatch):
    """All differ from one text in three places, and so from each other in six, which is too much."""
    monkeypatch.setattr(jaccard_join, "CROWD", 5)
    rng = random.Random(11)
    base = " ".join(f"w{i}" for i in range(200))
    texts = [_varied(rng, base, 3) for _ in range(80)]
    linked = {(a, b) for b, y in enumerate(texts) for a, x in enumerate(texts[:b])
              if 100 * len(_shingles(x) & _shingles(y)) >= 90 * len(_shingles(x) | _shingles(y))}
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "place long, text binary")
    prefixes = jaccard_join._with_groups(jaccard_join._prefixes(rows, 90, 3), None)
    pairs = {(r.a, r.b) for r in jaccard_join._between_groups(prefixes, 90).collect()}
    assert linked <= pairs and len(pairs) < len(linked) + 80


def test_missing_and_repeated_rows(frame):
    docs = frame([(None, "lonely words here now"), (3, ""), (3, "a b c d"), (3, "a b c d"), (2, None), (5, "a b c d"), (1, "x y z")])
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similar_documents(docs).collect())
    assert found == [(0, 2, 0), (1, 1, 1), (2, 0, 2), (3, 0, 3), (3, 2, 3), (3, 2, 3), (5, 2, 3)]
    assert similar_documents(docs.filter("false")).collect() == []
