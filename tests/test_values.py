"""Text and number rendering, and JSON line parsing."""
import json

from pyspark.sql import functions as F

from tessera.functions import sql
from tessera.functions.values import WHITESPACE, scalar_text, text
from tessera.sources.lines import parse_json


def _render(spark, fn, values):
    df = spark.createDataFrame([(json.dumps(v),) for v in values], "j string")
    rows = df.select(sql.column(fn(sql.E("parse_json(j)"))).alias("t")).collect()
    return [r.t for r in rows]


def test_text_rules(spark):
    got = _render(spark, text, ["  a  ", "", "   ", ["", " k "], 7, True, None, {"a": "b"}, "　x "])
    assert got == ["a", None, None, "k", None, None, None, None, "x"]


def test_lists_in_lists_are_searched_in_order(spark):
    values = [[["a"]], [[[" "], "", ["b", "c"]], "d"], [[[[5]]], 6], [[], [[]]], [{"a": ["x"]}, [None, ["e"]]]]
    assert _render(spark, text, values) == ["a", "b", None, None, "e"]
    assert _render(spark, scalar_text, values) == ["a", "b", "5", None, "e"]


def test_numbers_render_like_python(spark):
    df = spark.createDataFrame(
        [("0",), ("7.0",), ("2.50",), ("0.00001",), ("1e+16",), ("1e-05",), ("true",), ("88",),
         ("123.456",), ("1E2",), ("-3.5",), ('" 12 "',), ("0.0001",), ("12345678901234",)], "j string")
    got = [r.t for r in df.select(sql.column(scalar_text(sql.E("parse_json(j)"))).alias("t")).collect()]
    expected = [str(json.loads(j)).strip() if not isinstance(json.loads(j), bool) else None
                for j in ["0", "7.0", "2.50", "0.00001", "1e+16", "1e-05", "true", "88", "123.456", "1E2",
                          "-3.5", '" 12 "', "0.0001", "12345678901234"]]
    assert got == expected


def test_whitespace_matches_python_strip():
    assert all(c.isspace() for c in WHITESPACE)
    assert "﻿" not in WHITESPACE


def test_parse_json_errors(spark):
    # Made-up lines covering each parse outcome.
    lines = ['{"a":1}', '{"a":1,"a":2}', '{"a":1} x', '﻿{"a":1}', '[1]', '3', 'null', '"s"',
             '{"a":', '{"a":1}}', ' { "a" : 1 } ', '{"a":"\\u00e9"}']
    df = spark.createDataFrame([(c,) for c in lines], "content string")
    value, error = parse_json(F.col("content"))
    rows = df.select(error.alias("e"), F.to_json(value).alias("v")).collect()
    assert [r.e for r in rows] == [None, None, "invalid_json", "invalid_json", "not_object", "not_object",
                                   "not_object", "not_object", "invalid_json", "invalid_json", None, None]
    assert rows[1].v == '{"a":2}'
