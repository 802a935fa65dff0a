"""Document fingerprints that tell equal texts and locate edits.

A text is a tree: sections hold paragraphs, paragraphs hold sentences. Every
node's digest covers its children's (a Merkle tree), so equal roots mean equal
texts. Two trees are compared downwards, in order, through the branches that
differ, which gives the places of the edits.

A fingerprint is the tree in writing: the root's digest, then the sections
divided by ``/``, their paragraphs by ``.``, and each paragraph as the short
digests of its sentences.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import read_table

#: A sentence with the blanks after it, or up to 400 characters of one.
SENTENCE = re.compile(r"(?s)[^.!?]{1,400}[.!?]*\s*|[.!?]+\s*")
PARAGRAPH = re.compile(r"[^\n]*\n+|[^\n]+")
#: Hex digits of a sentence's short digest. One paragraph in EIGHTH ends its section, by its digest.
DIGITS = 8
EIGHTH = 8
#: Text that one range of neighbouring documents holds, about.
RANGE_BYTES = 16 << 20


def fingerprint(text: str) -> str:
    """The tree of ``text`` in writing.

    A section ends after an empty line or at a paragraph picked by its digest,
    so an edit changes the section it stands in and leaves the others alone.
    """
    root, section, sections, paragraphs = blake2b(digest_size=16), blake2b(digest_size=16), [], []
    for paragraph in PARAGRAPH.findall(text):
        node, leaves = blake2b(digest_size=16), []
        for sentence in SENTENCE.findall(paragraph):
            leaf = blake2b(sentence.encode(), digest_size=16)
            node.update(leaf.digest())
            leaves.append(leaf.hexdigest()[:DIGITS])
        section.update(node.digest())
        paragraphs.append("".join(leaves))
        if node.digest()[0] % EIGHTH == 0 or paragraph.endswith("\n\n"):
            root.update(section.digest())
            sections.append(".".join(paragraphs))
            section, paragraphs = blake2b(digest_size=16), []
    if paragraphs:
        root.update(section.digest())
        sections.append(".".join(paragraphs))
    return "/".join([root.hexdigest(), *sections])


def _sentences(nodes: list[str]) -> int:
    return sum(len(node) - node.count(".") for node in nodes) // DIGITS


def _in_order(left: list[str], right: list[str]) -> list[tuple[int, int]]:
    """Places of equal nodes in both lists, ascending in both.

    A node's first occurrence meets its first one in the other list, its second
    the second, and so on; of these pairs the longest ascending chain is kept.
    """
    places, seen = {}, Counter()
    for j, node in enumerate(right):
        places[node, seen[node]] = j
        seen[node] += 1
    seen = Counter()
    ends, tails, chain = [], [], []  # smallest end of a chain of each length, and its pair; each pair with the one before
    for i, node in enumerate(left):
        j = places.get((node, seen[node]))
        seen[node] += 1
        if j is not None:
            length = bisect_left(ends, j)
            chain.append((i, j, tails[length - 1] if length else -1))
            ends[length : length + 1], tails[length : length + 1] = [j], [len(chain) - 1]
    pairs, at = [], tails[-1] if tails else -1
    while at >= 0:
        i, j, at = chain[at]
        pairs.append((i, j))
    return pairs[::-1]


def _cut(nodes: list[str], level: int) -> list[str]:
    """Paragraphs of sections (level 0), or sentences of paragraphs (level 1)."""
    if level == 0:
        return [paragraph for section in nodes for paragraph in section.split(".")]
    return [node[i : i + DIGITS] for node in nodes for i in range(0, len(node), DIGITS)]


def _edits(left: list[str], right: list[str], at: int, to: int, level: int) -> Iterator[tuple[int, int, int, int]]:
    i = j = 0
    for x, y in [*_in_order(left, right), (len(left), len(right))]:
        ours, theirs = left[i:x], right[j:y]
        n, m = _sentences(ours), _sentences(theirs)
        if ours and theirs and level < 2:
            yield from _edits(_cut(ours, level), _cut(theirs, level), at, to, level + 1)
        elif ours or theirs:
            yield at, at + n, to, to + m
        same = _sentences(left[x : x + 1])
        at, to, i, j = at + n + same, to + m + same, x + 1, y + 1


def edits(a: str, b: str) -> list[tuple[int, int, int, int]]:
    """Where two texts differ, by their fingerprints: (start, end, start, end), in order.

    Sentences from the first start up to the first end of one text stand where
    those of the second start and end stand in the other; either may be none.
    Sentences count from 0 over the whole text. A moved passage is missing at
    one place and new at another. Branches that are equal are not looked into.
    """
    if a[:32] == b[:32]:
        return []
    return list(_edits(a.split("/")[1:], b.split("/")[1:], 0, 0, 0))


def likeness(a: str, b: str) -> float:
    """Share of the sentences of two fingerprints that stand in both in the same order: 1 for equal texts, 0 for unlike ones."""
    if a[:32] == b[:32]:
        return 1.0
    changed = sum(end - start + other_end - other for start, end, other, other_end in edits(a, b))
    return 1 - changed / max(1, _sentences(a.split("/")[1:]) + _sentences(b.split("/")[1:]))


def beside_next(docs: DataFrame) -> DataFrame:
    """(range, tail, doc_id, text): each range's documents in order, then the one that follows it, as its tail.

    Documents are ordered by doc_id and text, NULL first, and the first
    document follows the last. Each text moves once; only the first of a range
    moves twice.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(32, size // RANGE_BYTES)
    cuts = rows.select(F.col("doc_id").cast("double").alias("_id")).approxQuantile("_id", [k / parts for k in range(1, parts)], 0.1 / parts)
    edges = [-float("inf"), *sorted(set(cuts)), float("inf")]
    rows = rows.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf"))))
    rows = Bucketizer(splits=edges, inputCol="_id", outputCol="range").transform(rows) if len(edges) > 2 else rows.withColumn("range", F.lit(0.0))
    rows = rows.withColumn("range", F.col("range").cast("int"))
    firsts = rows.groupBy("range").agg(F.min("_id").alias("first"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    firsts = firsts.select("first", before.alias("before"))
    places = F.array(F.struct("range", F.lit(False).alias("tail")), F.struct(F.col("before").alias("range"), F.lit(True).alias("tail")))
    moved = rows.join(F.broadcast(firsts), F.col("_id") == F.col("first"), "left")
    return (
        moved.withColumn("place", F.explode(places))
        .where("place.range is not null")
        .select("place.range", "place.tail", "doc_id", "text")
        .repartition("range")
        .sortWithinPartitions("range", "tail", "doc_id", "text")
    )


def _edited(text: str, other: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


RESULT = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split(" ")[0] for c in RESULT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    last = None  # the row that waits for the next of its range
    for batch in batches:
        out = []
        for part, tail, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "tail", "doc_id", "text"))):
            if last and last[0] == part and last[1]:
                continue
            mark = fingerprint(text)
            if last and last[0] == part:
                edited = _edited(last[3], text)
                changed = fingerprint(edited)
                out.append((last[2], len(last[3]), edited, last[4], changed, likeness(last[4], changed), likeness(last[4], mark)))
            last = (part, tail, doc_id, text, mark)
        columns = zip(*out) if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text, and of the text with its last half replaced by the next document's beginning.

    Returns a row for each input row: doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, and the likeness of the fingerprint to the
    edited text's and to the next document's. NULL text reads as empty. A
    single document follows itself. Other columns are ignored.
    """
    return beside_next(docs).mapInArrow(_compared, RESULT)


def documents_fingerprinted(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version of each and with the next document."""
    rows = compare_with_edits(read_table(spark, base, "documents"))
    return rows.withColumn("edited_text", F.sha2("edited_text", 256)).withColumnRenamed("edited_text", "edited_sha256")
