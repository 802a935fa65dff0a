"""Degrees, distances and importance in a graph given as adjacency lines
(``graph_lines``), with the names of its nodes (``character_names``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE, strip_whitespace
from quarry.operators.links import both_ways, distances, importance
from quarry.operators.relational import lookup_labels, rows_at_min, top_k
from quarry.session import read_table


def _node(token: Column) -> Column:
    """A node's id, NULL unless the token is a decimal integer of 64 bits."""
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("long"))


def adjacency(lines: DataFrame, col: str = "value") -> DataFrame:
    """Each line's node with each of its neighbours: (u, v); v is NULL for a line without any.

    Tokens become rows before they are read as ids, which Spark compiles; a
    function over an array is interpreted for each token.
    """
    split = lines.select(F.split(strip_whitespace(F.col(col)), WHITESPACE).alias("_t"))
    others = F.slice("_t", 2, F.greatest(F.size("_t"), F.lit(1)))
    some = F.when(F.exists(others, lambda t: _node(t).isNotNull()), others)
    tokens = split.select(_node(F.get("_t", F.lit(0))).alias("u"), F.explode_outer(some).alias("_v")).where("u is not null")
    return tokens.select("u", _node(F.col("_v")).alias("v"), "_v").where("_v is null or v is not null").drop("_v")


def node_degree(lines: DataFrame, col: str = "value") -> DataFrame:
    """Degree of every node heading at least one line.

    A line is trimmed and split at white-space runs; its first token is the
    node (lines whose first token is not a 64-bit decimal integer are
    skipped) and every further token adds one, repeats and self-loops
    included. Degrees sum over all lines of a node.
    """
    text = strip_whitespace(F.col(col))
    tokens = F.split(text, WHITESPACE)
    head = F.get(tokens, 0)
    node = F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("long"))
    parsed = lines.where(text != F.lit("")).select(
        node.alias("node_id"), (F.size(tokens) - 1).cast("long").alias("_d")
    )
    return parsed.where(F.col("node_id").isNotNull()).groupBy("node_id").agg(F.sum("_d").alias("degree"))


def graph_node_degree(spark: SparkSession, base: str) -> DataFrame:
    """Degree of each heading node of the graph."""
    return node_degree(read_table(spark, base, "graph_lines"))


NODE_DEGREE_SQL = r"""
SELECT CAST(toks[1] AS BIGINT) AS node_id, CAST(sum(len(toks) - 1) AS BIGINT) AS degree
FROM (SELECT regexp_split_to_array(regexp_replace(value, '^\s+|\s+$', '', 'g'), '\s+') AS toks
      FROM graph_lines WHERE regexp_replace(value, '^\s+|\s+$', '', 'g') <> '') t
WHERE regexp_full_match(toks[1], '[+-]?[0-9]+') AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL
GROUP BY 1
"""


def least_connected_characters(spark: SparkSession, base: str) -> DataFrame:
    """Named nodes tied at the lowest degree of all heading nodes.

    The minimum is taken over every node, named or not, before names are
    attached, so an unnamed minimum gives no row.
    """
    low = rows_at_min(graph_node_degree(spark, base), "degree")
    names = read_table(spark, base, "character_names").select("node_id", "name")
    return low.join(names, "node_id").select("node_id", "name", "degree")


LEAST_CONNECTED_CHARACTERS_SQL = f"""
SELECT d.node_id, c.name, d.degree FROM ({NODE_DEGREE_SQL}) d JOIN character_names c ON c.node_id = d.node_id
WHERE d.degree = (SELECT min(degree) FROM ({NODE_DEGREE_SQL}) x)
"""


def most_connected_character(spark: SparkSession, base: str) -> DataFrame:
    """The node with the highest degree (ties by smaller id), with its name."""
    best = top_k(graph_node_degree(spark, base), [F.col("degree").desc(), F.col("node_id").asc()], 1)
    named = lookup_labels(best, read_table(spark, base, "character_names"), "node_id", "name")
    return named.select("node_id", "name", "degree")


MOST_CONNECTED_CHARACTER_SQL = f"""
SELECT d.node_id, c.name, d.degree FROM ({NODE_DEGREE_SQL}) d LEFT JOIN character_names c ON c.node_id = d.node_id
ORDER BY d.degree DESC, d.node_id LIMIT 1
"""


def degrees_of_separation(spark: SparkSession, base: str, start: int = 2) -> DataFrame:
    """Fewest connections between ``start`` and every named character; NULL when nothing leads there."""
    links = both_ways(adjacency(read_table(spark, base, "graph_lines")).where("v is not null"))
    names = read_table(spark, base, "character_names").select("node_id", "name")
    return lookup_labels(names, distances(links, start), "node_id", "distance", alias="separation")


def character_importance(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of every node of the graph, with its name, NULL when it has none."""
    lines = adjacency(read_table(spark, base, "graph_lines"))
    nodes = lines.select(F.col("u").alias("node_id")).union(lines.where("v is not null").select("v")).distinct()
    weights = importance(nodes, both_ways(lines.where("v is not null")))
    named = lookup_labels(weights, read_table(spark, base, "character_names"), "node_id", "name")
    return named.select("node_id", "name", F.col("weight").alias("importance"))
