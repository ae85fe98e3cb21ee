import re

from made_texts import passages_of
from tessera.llm.decontamination import benchmark_hits


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, content in items:
        own = _words(content)
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found - {"None"})


def test_same_hits_as_a_full_search(spark, frame):
    texts = passages_of(3, 60, 40, 60)
    items = [(i, " ".join((t or "").upper().split()[5:40])) for i, t in enumerate(texts[:12])]
    items += [(12, "w1é w2"), (13, None), (14, "..."), (15, "one, two: THREE"), (15, items[0][1]), (None, "w3 w4")]
    found = benchmark_hits(frame(texts), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == {
        i: _expected(t, items) for i, t in enumerate(texts)}


def test_missing_ids_and_an_empty_benchmark(spark, frame):
    items = spark.createDataFrame([(1, "alpha beta")], "item_id bigint, text string")
    docs = frame([(None, "alpha beta"), (None, "gamma"), (1, "Alpha-beta!"), (1, "delta")])
    assert sorted(r.n_hit for r in benchmark_hits(docs, items).collect()) == [0, 0, 2, 2]
    assert [r.n_hit for r in benchmark_hits(docs, items.filter("false")).collect()] == [0] * 4
    assert benchmark_hits(docs.filter("false"), items).collect() == []
