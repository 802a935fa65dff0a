"""Dealing documents out to chunks of bounded size.

Some operators visit the documents several times and bring each visit what the
one before found out. A chunk holds a few megabytes of documents that belong
together by a hash only, so no key, source or group of copies can fill it, and
what concerns a chunk's documents is sent to the chunk and not to each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType
from pyspark.sql.window import Window

#: Text in a chunk, and the least number of chunks, which keeps all cores busy on small tables.
CHUNK_BYTES = 4 << 20
LEAST_CHUNKS = 64


def into_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` as (chunk, doc_id, text); NULL text becomes empty, other columns go."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    chunks = max(LEAST_CHUNKS, -(-size // chunk_bytes))
    return docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


def recurring(hashes: DataFrame) -> DataFrame:
    """Of rows (chunk, hash, n), those whose hash counts two or more over all chunks, as (chunk, hash).

    The tasks that make the rows have counted their own repeats already, so a
    passage in many documents gives a row for each chunk and task at most.
    """
    total = F.sum("n").over(Window.partitionBy("hash"))
    return hashes.withColumn("total", total).where("total > 1").select("chunk", "hash")


def schema_with(df: DataFrame, name: str, kind: DataType) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields, StructField(name, kind)])
