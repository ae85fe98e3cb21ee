import re

from pyspark.sql import functions as F

from made_texts import passages_of
from tessera.llm import quality_rules


def _measures(text):
    words, windows = re.findall(r"[^\x20\x09-\x0D]+", text), {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_python(frame):
    texts = [t or "" for t in passages_of(7, 60, 12, 40)] + ["a b c d e f g h " * 9, "x\ny\nx\n\n\n x\nx", "# | <a> & 5 % $ *", "\x0b\x1c\x85 é"]
    texts += ["w " * 5000, "one two three four five six seven eight"]
    text = F.col("text")
    rows = frame(texts).select("doc_id", quality_rules.n_words(text), quality_rules.word_chars(text), quality_rules.n_symbols(text),
                               quality_rules.n_dup_lines(text), quality_rules.n_repeat_words(text)).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: _measures(t) for i, t in enumerate(texts)}


def test_only_poor_documents_go(frame):
    prose = " ".join(f"word{i}" for i in range(60))
    poor = [None, "", "too short", "again and again and so on and so " * 20, prose.replace(" ", "%%% "), prose.upper().replace("WORD", "LOUD "),
            prose.replace(" ", " | "), "\n".join([prose[:60]] * 2 + ["- a"] * 60)]
    kept = quality_rules.keep_good(frame([prose, prose, prose + "\nSee page 5 & 6."] + poor))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    assert kept.columns == frame([]).columns
    assert quality_rules.keep_good(frame([prose]).filter("false")).collect() == []


def test_rules_that_reject_most_for_their_time_come_first(frame):
    text = F.col("text")
    slow = F.size(F.filter(F.sequence(F.lit(1), F.lit(200_000)), lambda i: i % 7 == 0)) < 0
    rules = {"slow": slow, "never": F.length(text) < 0, "often": F.length(text) > 0}
    assert list(quality_rules.order_rules(frame(["some text"] * 300), rules))[0] == "often"
