import random
import re

from tessera.llm import conversation_repair
from tessera.llm.conversation_repair import best_edits, cheapest_edits, repair_conversations


def _every_repair(signs, inserts):
    """(cost, letters, speakers) of all ways to edit turns, with few insertions: tries everything."""
    found = [(0, "", "")]
    for i in range(len(signs) + 1):
        for _ in range(inserts):
            found += [(c + 5, e + "I", s + x) for c, e, s in found if e.count("I") < inserts for x in "ua"]
            found = list(set(found))
        if i < len(signs):
            sign, more = signs[i], 5 if signs[i].isupper() else 0
            found = [(c + 2, e + "D", s) for c, e, s in found] + ([] if sign == "-" else
                     [(c + more, e + "K", s + sign.lower()) for c, e, s in found] + [(c + more + 1, e + "R", s + x) for c, e, s in found for x in "ua"])
    return [(c, e) for c, e, s in found if re.fullmatch("(s?(ua)+)?", s)]


def test_edits_match_trying_everything():
    rng = random.Random(5)
    for size in range(300):
        signs = "".join(rng.choice("uuuaaasx-UA") for _ in range(size % 5))
        assert cheapest_edits(signs) == min(_every_repair(signs, 1)), signs


def test_long_conversations_are_searched_in_blocks(monkeypatch):
    rng = random.Random(6)
    long = ["".join(rng.choice("uauasx-UAS") for _ in range(rng.randrange(2, 40))) for _ in range(400)]
    whole = [cheapest_edits(signs) for signs in long]
    monkeypatch.setattr(conversation_repair, "BLOCK", 3)
    assert [best_edits(signs) for signs in long] == whole
    monkeypatch.undo()
    cost, audit = best_edits("ua" * 50_000 + "u")
    assert cost == 2 and len(audit) == 100_001


# Made-up chat turns, some of them damaged on purpose.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "What now?"), (2, 1, "user", "An answer."), (2, 4, "user", "And then?"), (2, 5, "assistant", "It stopped in the mid"),
    (3, None, "user", " \t"), (3, None, None, None), (3, 7, "user", "Twice."), (3, 7, "user", "Twice."),
    (None, 1, "assistant", "Nobody asked."),
]


def test_faults_and_repaired_turns(spark):
    table = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id bigint, turn int, role string, text string, id string")
    rows = {r.conv_id: r for r in repair_conversations(table).collect()}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in rows.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 0, 1, 2, 5, "DKRD"), 3: (0, 2, 1, 0, 3, 8, "DDDD"), None: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(t) for t in rows[2].turns] == [("user", "An answer."), ("assistant", "And then?")]
    assert [t.role for t in rows[1].turns] == ["system", "user", "assistant"] and rows[3].turns == []
    assert repair_conversations(table.filter("false")).collect() == []
