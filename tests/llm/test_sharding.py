import numpy as np

from tessera.llm.sharding import permute, shard_rows


def test_permutation_and_its_inverse():
    for count in (1, 2, 3, 17, 1000, 4097):
        places = permute(np.arange(count), count, seed=5)
        assert sorted(places) == list(range(count))
        assert (permute(places, count, seed=5, inverse=True) == np.arange(count)).all()
    assert (permute(np.arange(1000), 1000, 1) != permute(np.arange(1000), 1000, 2)).any()


def test_shards_are_even_gapless_and_computable(frame):
    docs = frame([(i * 7, f"t{i}") for i in range(203)] + [(7, "again"), (None, None), (None, None)])
    rows = shard_rows(docs, "doc_id", "text", shards=8, seed=3).collect()
    assert len(rows) == 206
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} == {25, 26}
    order = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    places = permute(np.arange(206), 206, seed=3)
    assert [(p % 8, p // 8) for p in places[2:]] == [(r.shard, r.slot) for r in order[2:]]


def test_no_rows(frame):
    assert shard_rows(frame([(1, "a")]).filter("doc_id > 1"), "doc_id", shards=3).collect() == []
