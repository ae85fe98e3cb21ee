import random

import corpus_pipeline


def _prose(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 8))) for _ in range(count))


def test_each_stage_takes_effect(spark, frame, tmp_path):
    clean, twin, leak = _prose(1, 200), _prose(2, 300), _prose(3, 60)
    lines = "\n".join(_prose(i, 9) for i in range(20, 50))
    texts = [clean, twin, twin + " end", _prose(4, 100) + " " + leak, _prose(5, 50) + "\n" + lines, _prose(6, 50) + "\n" + lines,
             "too short", "loud!! " * 60, None]
    docs = frame(texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, after = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        after[name] = {r.doc_id: r for r in kept.collect()}
    assert set(after["quality rules"]) == {0, 1, 2, 3, 4, 5}
    assert after["line dedup"][4].text == texts[4]
    assert after["line dedup"][5].n_chars == len(after["line dedup"][5].text) < len(texts[5])
    assert set(after["near dedup"]) == {0, 1, 3, 4, 5}
    assert set(after["decontamination"]) == {0, 1, 4, 5}
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in result} == {0, 1, 4, 5} and all(r.restored and r.n_tokens for r in result)


def test_copies_of_a_few_lines_leave_nothing_behind(spark, frame):
    texts = ["\n".join(_prose(5 * i + j, 9) for j in range(5)) + "\n" * (i % 3) for i in range(100, 130)]
    kept = corpus_pipeline.line_dedup(spark, frame(texts + texts + [None, ""]), "").collect()
    assert {r.doc_id: r.text for r in kept} == dict(enumerate(texts)) | {60: None, 61: ""}


def test_rows_without_an_id_of_their_own_are_judged_by_their_text(spark, frame, tmp_path):
    clean, twin, leak = _prose(1, 200), _prose(2, 300), _prose(3, 60)
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame([(1, twin), (1, clean), (2, twin), (2, _prose(4, 200)), (None, twin), (None, _prose(5, 200)), (None, _prose(5, 200))])
    kept = corpus_pipeline.near_dedup(spark, docs, "").collect()
    assert sorted((r.doc_id or 9, r.text) for r in kept) == sorted([(1, twin), (1, clean), (2, _prose(4, 200)), (9, _prose(5, 200))])
    docs = frame([(1, leak), (1, clean), (None, leak), (None, twin)])
    kept = corpus_pipeline.decontamination(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 9, r.text) for r in kept) == [(1, clean), (9, twin)]


def test_a_column_named_key_keeps_its_values(spark, frame):
    docs = frame([_prose(1, 200), _prose(1, 200), _prose(2, 200)])
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.schema == docs.schema and sorted((r.doc_id, r.key) for r in kept.collect()) == [(0, "k"), (2, "k")]
