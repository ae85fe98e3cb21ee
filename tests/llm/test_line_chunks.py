import random

from tessera.llm.line_chunks import chunks, drop_repeated_lines


def _expected(texts):
    """Walk through the texts in order and drop every two lines that stood before, with the blank lines after them."""
    seen, out = {}, {}
    for i, text in enumerate(texts):
        parts = []  # a line with a word in it, and the blank lines after it
        for line in (text or "").split("\n"):
            if parts and not line.strip():
                parts[-1].append(line)
            else:
                parts.append([line])
        gone = set()
        for j, (a, b) in enumerate(zip(parts, parts[1:])):
            first = seen.setdefault("\n".join([*a, b[0]]), (i, j))
            if first < (i, j - 1):
                gone |= {j, j + 1}
        kept = [line for j, p in enumerate(parts) if j not in gone for line in p]
        out[i] = (None if text is None else "\n".join(kept), sum(len(parts[j]) for j in gone))
    return out


def test_same_as_one_pass_in_order(frame):
    rng = random.Random(4)
    pool = [f"line {rng.randrange(400)}" for _ in range(300)] + ["a", "", " ", "b"] * 5 + ["c"] * 9
    texts = []
    for _ in range(50):
        at = rng.randrange(len(pool))
        texts.append("\n".join(["start"] + pool[at:at + rng.randrange(40)] + [f"own {rng.random()}"]))
    texts += [None, "", "\n\n\n", texts[0], texts[0], "z" * 70_000]
    rows = drop_repeated_lines(frame(texts)).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in rows} == _expected(texts)
    assert sum(r.n_removed_lines for r in rows) > 50
    assert rows[0].asDict().keys() >= {"doc_id", "text", "row", "key", "n_lines"}


def test_every_short_repeat_inside_other_lines_goes(frame):
    texts, kept = [], {}
    for i in range(100):
        passage = [f"passage {i} line {j}" for j in range(2 + i % 5)]
        texts += ["\n".join([f"{place} before {i}", *passage, f"{place} after {i}"]) for place in ("here", "there")]
        kept |= {2 * i: texts[-2], 2 * i + 1: f"there before {i}\nthere after {i}"}
    assert {r.doc_id: r.text for r in drop_repeated_lines(frame(texts)).collect()} == kept


def test_chunks_depend_on_their_own_lines_only():
    lines = [f"l{i * i % 97}" for i in range(80)]
    text = "\n".join(lines).encode()
    assert [c.split(b"\n")[0].decode() for c in chunks(text)] == lines[:-1]
    assert chunks(b"new\nlines\n" + text)[2:] == chunks(text)


def test_repeated_ids_and_no_rows(frame):
    text = "\n".join(f"line {i}" for i in range(30))
    rows = drop_repeated_lines(frame([(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r.doc_id or 9, r.n_removed_lines > 0) for r in rows) == [(1, False), (1, False), (2, True), (9, True)]
    assert drop_repeated_lines(frame([text]).filter("false")).collect() == []
