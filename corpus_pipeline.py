"""From raw documents to encoded training data.

Each stage takes the session, the documents left by the one before, and the
folder of input tables, and returns a DataFrame. Between stages the documents
are stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, jaccard, mixing, quality, secret_scan
from quarry.session import fresh_dir, read_table


def good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier, learnt on the labelled ones, does not reject, with all their columns."""
    machine = quality.learn(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    own = "_" * (1 + max(map(len, docs.columns)))
    scored = quality.score(docs.withColumnRenamed("score", own), machine).where(F.col("score") >= quality.KEEP)
    return scored.drop("score").withColumnRenamed(own, "score").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one of smallest id.

    Rows with the same id are one document and stay or go together; rows with
    a NULL id are in no group and stay.
    """
    groups = jaccard.similar_groups(docs, length=5, percent=80)
    first = groups.where("component_id = doc_id or doc_id is null").select("doc_id").distinct()
    return docs.join(first, docs.doc_id.eqNullSafe(first.doc_id), "left_semi")


def secrets_masked(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with credentials in their texts masked and lengths counted anew."""
    masked = secret_scan.mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sources_mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in the mix of sources by weight, some left out and some repeated."""
    return mixing.mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens and tokens."""
    return bpe.encode(docs, bpe.default_vocabulary())


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("secrets", secrets_masked),
    ("mixing", sources_mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(path := fresh_dir(spark, f"stage-{name}"))
        docs = spark.read.parquet(path)
    return docs
