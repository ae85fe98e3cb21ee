"""Find personal identifiers, by form and by the words that lead up to them.

E-mail and IP addresses, card and phone numbers are found by their form. They
are the seeds of a search for identifiers of other forms: the words before a
seed are a pattern, and every token with a digit in it that follows the same
words is an instance of that pattern. Patterns and instances form a graph. In
turn, a pattern is scored by its instances and an instance by its patterns; what
follows patterns of a high score is an identifier as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage

# Possessive repeats and look-behinds keep long texts from being tried again
# from every position; \G allows a match that starts where the last one ended.
LOCAL = "A-Za-z0-9._%+-"
FORMS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TOKEN = r"(?<!\S)(?=\S*[0-9])\S{6,}+"
ROUNDS = 3
CONFIDENT = 0.8
FEWEST_SEEDS = 5


def _located(text: Column, pattern: str) -> Column:
    """(start, end, value, left) of every match, in code points; ``left`` is the text up to it from the one before."""
    matches, rest = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,left:string>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state.getField("at") + F.length(pair.getField("left"))
        end = start + F.length(pair.getField("value"))
        found = F.struct(start.alias("start"), end.alias("end"), pair.getField("value").alias("value"),
                         F.right(pair.getField("left"), F.lit(80)).alias("left"))
        return F.struct(end.alias("at"), F.concat(state.getField("found"), F.array(found)).alias("found"))

    pairs = F.filter(F.arrays_zip(matches.alias("value"), rest.alias("left")), lambda p: p.getField("value").isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(pairs, empty, add, lambda s: s.getField("found"))).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,left:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right is doubled, less 9 if over 9; the sum must end in 0."""
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda v: F.when(F.length(_digits(v)).between(12, 19), _passes_luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _of_kind(text: Column, kind: str) -> Column:
    """Valid matches of one kind, in a form that sorts by start, then by kind."""
    def tagged(m: Column) -> Column:
        return F.struct(m.getField("start").alias("start"), F.lit(list(FORMS).index(kind)).alias("rank"),
                        m.getField("end").alias("end"), F.lit(kind).alias("kind"), m.getField("value").alias("value"),
                        m.getField("left").alias("left"))

    return F.transform(F.filter(_located(text, FORMS[kind]), lambda m: VALID[kind](m.getField("value"))), tagged)


def _pattern(left: Column, value: Column) -> Column:
    """The two words before an identifier, or the name that its own token starts with, as in ``id=``."""
    named = F.regexp_extract(value, r"^(\p{L}+[=:])", 1)
    return F.lower(F.when(named != "", named).otherwise(F.regexp_extract(left, r"(\S+\s+\S+\s*)$", 1)))


def _learned(seen: DataFrame) -> DataFrame:
    """Patterns that mostly lead up to identifiers, from (pattern, value, seed) rows."""
    links = cut_lineage(seen.filter("pattern != ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    scores = links.select("value", F.col("seed").cast("double").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    for _ in range(ROUNDS):
        # A pattern is as good as its instances are on average; one more, of score 0, holds back rare patterns.
        patterns = (links.join(scores, "value").groupBy("pattern")
                    .agg((F.sum("score") / (F.count("*") + 1)).alias("pattern_score"), F.sum("seed").alias("seeds")))
        scores = cut_lineage(links.join(patterns, "pattern").groupBy("value").agg(
            F.greatest(F.max("seed").cast("double"), F.avg("pattern_score")).alias("score")))
    return patterns.filter((F.col("pattern_score") >= CONFIDENT) & (F.col("seeds") >= FEWEST_SEEDS)).select("pattern")


def find_identifiers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``by_form`` and ``learned``: arrays of (start, kind, end) for every whole text.

    Offsets count code points and ends are exclusive. ``by_form`` holds the
    leftmost matches of each kind that do not overlap and are valid: IP parts up
    to 255, cards of 12 to 19 digits with a right check digit, phones of 9 to 15
    digits. ``learned`` holds further tokens, as kind ``other``, after words that
    mostly precede such identifiers anywhere in the table. A missing text is
    empty and has none. Rows with repeated or missing ids are kept apart. An
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column).alias("id"), F.array_sort(F.concat(*(_of_kind(text, k) for k in FORMS))).alias("seeds"),
                        _located(text, TOKEN).alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists("seeds", lambda s: (s.getField("start") < t.getField("end"))
                                                   & (t.getField("start") < s.getField("end"))))
    found = cut_lineage(found.select("id", "seeds", apart.alias("tokens")).withColumn("row", F.monotonically_increasing_id()))
    as_seen = lambda column, seed: found.select("row", F.explode(column).alias("m")).select(
        "row", _pattern(F.col("m.left"), F.col("m.value")).alias("pattern"), "m.value", "m.start", "m.end", F.lit(seed).alias("seed"))
    tokens = as_seen("tokens", 0)
    learned = _learned(as_seen("seeds", 1).unionAll(tokens))
    extra = tokens.join(learned, "pattern").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", F.lit("other").alias("kind"), "end"))).alias("learned"))
    slim = F.transform("seeds", lambda s: F.struct(s.getField("start").alias("start"), s.getField("kind").alias("kind"), s.getField("end").alias("end")))
    return found.join(extra, "row", "left").select(
        F.col("id").alias(id_column), slim.alias("by_form"),
        F.coalesce("learned", F.array().cast("array<struct<start:int,kind:string,end:int>>")).alias("learned"))
