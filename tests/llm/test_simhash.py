import random
import re

import numpy as np
import xxhash

from made_texts import passages_of
from tessera.llm.components import connected_components
from tessera.llm.simhash import fingerprint, fuzzy_keys, near_duplicates


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    """The smallest member of everyone's group, by repeated merging."""
    label = list(range(len(nodes)))
    for i in range(len(nodes)):
        for j in range(i):
            if label[i] != label[j] and linked(nodes[i], nodes[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_prints_within_four_bits_share_a_key():
    rng = random.Random(1)
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(5)):
            b ^= 1 << bit
        rows, keys = fuzzy_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_groups_match_all_pairs(frame):
    texts = passages_of(5, 40, 60, 50)
    texts += [" ".join(t.split()[:-1]) + " changed" for t in texts[:20] if t]
    prints = [_fingerprint(t) for t in texts]
    assert [fingerprint((t or "").encode(), 4) for t in texts] == prints
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(frame(texts)).collect()}
    groups = _components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert found == {i: (p, g) for i, (p, g) in enumerate(zip(prints, groups))}


def test_missing_ids_and_no_rows(frame):
    docs = frame([(None, "lonely words here"), (3, ""), (2, None), (2, " ")])
    assert sorted((r.component_id or 0) for r in near_duplicates(docs).collect()) == [0, 2, 2, 2]
    assert near_duplicates(docs.filter("false")).collect() == []


def test_components_of_paths_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4), (None, 1), (200, 199)]
    rng.shuffle(edges)
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}, 199: 199, 200: 199}
