import random

from tessera.llm.compression_quality import fit_quality, score_quality


def _texts(count):
    """Made-up labelled texts: sentences are good, shouted and symbol-ridden words are bad."""
    rng = random.Random(0)
    words = ["river", "stone", "walks", "under", "the", "old", "bridge", "and", "sings", "slowly", "home"]
    for i in range(count):
        own = [rng.choice(words) for _ in range(rng.randrange(5, 120))]
        yield i, i % 3 > 0, " ".join(own if i % 3 else [f"{w.upper()}%%!" for w in own])


def test_held_out_accuracy(spark, frame):
    rows = list(_texts(900))
    docs = frame([(i, t) for i, _, t in rows] + [(2000, None), (None, "the old bridge"), (2001, "x" * 90_000)])
    labels = spark.createDataFrame([(i, int(y)) for i, y, _ in rows if i < 600] + [(None, 1), (5000, 0), (3, None)],
                                   "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(scores) == 903 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == y for i, y, _ in rows if i >= 600) >= 295


def test_without_labels_every_score_is_even(spark, frame):
    docs = frame(["a", None])
    model = fit_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert model is None
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5, 0.5]
