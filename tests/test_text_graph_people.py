import os

import regex
from pyspark.sql import functions as F

from quarry.functions.numeric import mean_rounded, percent_label
from quarry.functions.text import UNICODE_NON_WORD
from quarry.plans.graph import node_degree
from quarry.plans.text import word_count


def test_ascii_words(spark):
    lines = spark.createDataFrame([("café it's a_1.",), ("",), (None,), ("  The\tTHE the-end ",)], "value string")
    got = {r.word: r.n for r in word_count(lines).collect()}
    assert got == {"caf": 1, "it": 1, "s": 1, "a_1": 1, "the": 3, "end": 1}


def test_unicode_words_match_python_regex(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    lines = spark.read.parquet(f"{base}/book_lines.parquet")
    got = {r.word: r.n for r in word_count(lines, non_word=UNICODE_NON_WORD).collect()}
    splitter = regex.compile(r"[^\p{L}\p{M}\p{Nd}\p{Pc}]+")
    exp = {}
    for (value,) in lines.select("value").collect():
        for tok in splitter.split(value or ""):
            if tok:
                w = tok.lower()
                exp[w] = exp.get(w, 0) + 1
    assert got == exp
    made_up = spark.createDataFrame([("Zürich café it's naïve_x",)], "value string")
    assert {r.word for r in word_count(made_up, non_word=UNICODE_NON_WORD).collect()} == {"zürich", "café", "it", "s", "naïve_x"}


def test_node_degree_edge_cases(spark):
    # made-up adjacency lines, including blank and malformed ones
    lines = spark.createDataFrame(
        [("5",), ("5 1  2 ",), ("  7 7 7",), ("",), ("   ",), ("x 1 2",), ("99999999999999999999 1",), ("\t8\t1",)],
        "value string")
    got = {r.node_id: r.degree for r in node_degree(lines).collect()}
    assert got == {5: 2, 7: 2, 8: 1}


def test_mean_rounding_and_percent_label(spark):
    df = spark.createDataFrame([(2138, 8, 1, 16), (201, 200, 1, 3), (-5, 2, 0, 4), (1, 0, 2, 3)], "s long, n long, p long, w long")
    got = [(r.m, r.pct) for r in df.select(mean_rounded(F.col("s"), F.col("n")).alias("m"),
                                           percent_label(F.col("p"), F.col("w")).alias("pct")).collect()]
    # 2138/8 = 267.25; 201/200 = 1.005 rounds up; -2.5 rounds away from zero; n = 0 gives NULL
    assert got == [(267.25, "6.2%"), (1.01, "33.3%"), (-2.5, "0.0%"), (None, "66.7%")]


def test_words_array(spark):
    from quarry.functions.text import words

    df = spark.createDataFrame([("Hello, WORLD_1 -- it's",), (None,)], "value string")
    assert [r.w for r in df.select(words("value").alias("w")).collect()] == [["hello", "world_1", "it", "s"], []]
