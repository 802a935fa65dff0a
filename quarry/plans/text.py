"""Word frequencies of book text (``book_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import ASCII_NON_WORD, UNICODE_NON_WORD
from quarry.operators.relational import top_k, top_k_per_group
from quarry.session import read_table


def word_count(lines: DataFrame, col: str = "value", non_word: str = ASCII_NON_WORD) -> DataFrame:
    """Occurrences of each lower-cased word of ``lines[col]``.

    Words are split at runs matching ``non_word``. Frequent words are
    combined map-side before the shuffle, so a Zipf-heavy word does not
    gather its occurrences in one task.
    """
    tokens = lines.select(F.explode(F.split(F.col(col), non_word)).alias("_t"))
    return (
        tokens.where(F.col("_t") != F.lit(""))
        .groupBy(F.lower(F.col("_t")).alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def book_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies of all book lines, ASCII word characters only."""
    return word_count(read_table(spark, base, "book_lines"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines
  WHERE value IS NOT NULL) t
WHERE word <> '' GROUP BY word
"""


def book_word_count_unicode(spark: SparkSession, base: str) -> DataFrame:
    """Word frequencies with Unicode letters, marks, digits and connectors as word characters."""
    return word_count(read_table(spark, base, "book_lines"), non_word=UNICODE_NON_WORD)


def top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by the word in code-point order."""
    counts = book_word_count(spark, base)
    best = top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return best.select(F.col("rank").cast("int"), "word", "n")


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n
FROM ({WORD_COUNT_SQL}) c ORDER BY n DESC, word LIMIT 20
"""


def word_count_by_book(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each word in each book, and their share of the book's words."""
    lines = read_table(spark, base, "book_lines")
    words = lines.select("book_id", F.explode(F.split("value", ASCII_NON_WORD)).alias("word")).where("word <> ''")
    counts = words.groupBy("book_id", F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    totals = counts.groupBy("book_id").agg(F.sum("n").alias("_all"))
    return counts.join(totals, "book_id").select("book_id", "word", "n", (F.col("n") / F.col("_all")).alias("share"))


WORD_COUNT_BY_BOOK_SQL = r"""
SELECT book_id, word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY book_id) AS share
FROM (SELECT book_id, lower(unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+'))) AS word FROM book_lines
      WHERE value IS NOT NULL) t
WHERE word <> '' GROUP BY book_id, word
"""


def book_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each book: frequent in it and found in few other books.

    A word's score is its count in the book times ln(all books / books with the
    word). Words of every book score 0 and are left out. Ties, to six decimals,
    go by the word in code-point order.
    """
    lines = read_table(spark, base, "book_lines")
    words = lines.select("book_id", F.explode(F.split("value", UNICODE_NON_WORD)).alias("word")).where("word <> ''")
    counts = words.groupBy("book_id", F.lower("word").alias("word")).agg(F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("_with"))
    books = F.broadcast(counts.agg(F.count_distinct("book_id").alias("_books")))  # one row
    rare = spread.join(books).where("_with < _books")
    scored = counts.join(rare, "word").withColumn("score", F.col("n") * F.ln(F.col("_books") / F.col("_with")))
    best = top_k_per_group(scored, "book_id", [F.round("score", 6).desc(), F.col("word").asc()], k)
    return best.select("book_id", F.col("rank").cast("int"), "word", "n", "score")


BOOK_KEYWORDS_SQL = r"""
WITH c AS (SELECT book_id, word, count(*) AS n
           FROM (SELECT book_id, lower(unnest(regexp_split_to_array(value, '[^\p{L}\p{M}\p{Nd}\p{Pc}]+'))) AS word
                 FROM book_lines WHERE value IS NOT NULL) t
           WHERE word <> '' GROUP BY book_id, word),
s AS (SELECT *, n * ln((SELECT count(DISTINCT book_id) FROM c) / count(*) OVER (PARTITION BY word)) AS score FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY round(score, 6) DESC, word) AS rank FROM s WHERE score > 0)
SELECT book_id, CAST(rank AS INT) AS rank, word, n, score FROM r WHERE rank <= 10
"""
