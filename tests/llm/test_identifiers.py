import hashlib
import random
import re

from tessera.llm.jobs import find_personal_data
from tessera.llm.identifiers import find_identifiers

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d * (1 + i % 2) for i, d in enumerate(digits[::-1])]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _expected(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, form) in enumerate(FORMS.items())
             for m in re.finditer(form, text or "") if _valid(kind, m[0])]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_same_forms_as_plain_patterns(frame):
    # Made-up identifiers and fragments of them, put together at random.
    rng = random.Random(1)
    parts = ["a.b@c.d", "@", "x@y", "_z@q.org", "é", "1.2.3.4", ".5.6.7", "256.1.1.1", "0012.9.255.3", " ", "-", "4111 1111 1111 1111",
             "4111-1111", "12", "+1 (555) 010-0199", "+", "(", ")", "+44.20", "word", "\n", "5500005555555559", "😀", "7"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(600)]
    texts += [None, "", "1.2.3.4 " * 500]
    long = ["9" * 60_000, "a" * 60_000, "1-" * 30_000]
    rows = find_identifiers(frame(texts + long)).collect()
    found = {r.doc_id: [tuple(s) for s in r.by_form] for r in rows}
    assert found == {i: _expected(t) for i, t in enumerate(texts)} | {len(texts) + i: [] for i in range(3)}


def test_words_before_known_forms_reveal_other_identifiers(frame):
    # Made-up account names.
    known = [f"Please write to user{i}@example.org today" for i in range(40)]
    texts = known + ["Please write to agent-77431 today", "chapter one has 123456 words"]
    rows = {r.doc_id: r.learned for r in find_identifiers(frame(texts)).collect()}
    assert [tuple(s) for s in rows[40]] == [(16, "other", 27)]
    assert not any(rows[i] for i in rows if i != 40)


def test_repeated_and_missing_ids_and_no_rows(frame):
    docs = frame([(1, "a@b.c"), (1, "no"), (None, "1.1.1.1"), (None, None)])
    assert sorted(len(r.by_form) for r in find_identifiers(docs).collect()) == [0, 0, 1, 1]
    assert find_identifiers(docs.filter("false")).collect() == []


def test_spans_that_start_together_keep_the_order_of_kinds(spark, frame, tmp_path):
    # An invented address that starts with the digits of a test card.
    frame(["mail 4111111111111111@x.com now", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in find_personal_data(spark, str(tmp_path)).collect()}
    assert rows[0].spans == "email:5:27,card:5:21" and (rows[0].n_email, rows[0].n_card, rows[0].n_ip) == (1, 1, 0)
    assert rows[0].base_sha256 == hashlib.sha256(rows[0].spans.encode()).hexdigest() and rows[1].spans == ""
