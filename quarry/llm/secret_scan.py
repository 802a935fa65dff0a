"""Finding credentials in texts: known forms, and tokens that look random.

Known forms are assignments to a password-like name, access keys and long
lower-case hex strings. Any other long token goes through a battery of tests in
the encoding that its characters suggest (hex, base 32, 36, 62 or 64):

    * chi-squared: are the alphabet's characters used evenly?
    * runs: does the token change between the alphabet's halves as often as chance would?
    * serial correlation: does a character tell of the next one?

A token must pass all three, and must also be unlikely as an ordinary word or
name of its length, which repeats characters more and seldom changes between
capitals, small letters and digits. The second p-value is controlled for false
discoveries over a document's tokens (Benjamini-Hochberg), with a weight by
length, since a longer token carries more evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_SECRET = 6
#: '=' only pads a token's end; before more characters it stands between a name and its value, which may be shorter.
TOKEN = r"(?:[A-Za-z0-9+/_-]{20,}|(?<==)[A-Za-z0-9+/_-]{12,})(?:={1,6}(?![A-Za-z0-9+/_=-]))?"

KNOWN_KINDS = ("assign", "access", "hex")
KINDS = (*KNOWN_KINDS, "random")

#: Share of a document's reported tokens that may be ordinary ones, and the level at which a test finds a token not random.
FALSE_DISCOVERIES = 1e-3
NOT_RANDOM = 1e-3
#: How often two letters of ordinary text are the same, and how often neighbours in a name differ in kind.
SAME_LETTER = 0.066
KIND_CHANGES = 0.1

ENCODINGS = (
    ("0123456789abcdef", re.compile(r"[0-9a-f]+\Z")),
    ("0123456789ABCDEF", re.compile(r"[0-9A-F]+\Z")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", re.compile(r"[A-Z2-7]+=*\Z")),
    ("abcdefghijklmnopqrstuvwxyz234567", re.compile(r"[a-z2-7]+=*\Z")),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", re.compile(r"[0-9A-Z]+\Z")),
    ("0123456789abcdefghijklmnopqrstuvwxyz", re.compile(r"[0-9a-z]+\Z")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", re.compile(r"[A-Za-z0-9]+\Z")),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", re.compile(r"")),
)


def _upper(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def _log_chance(changes: int, places: int) -> float:
    """Logarithm of the chance that an ordinary name changes in kind at ``changes`` of ``places``."""
    ways = math.lgamma(places + 1) - math.lgamma(changes + 1) - math.lgamma(places - changes + 1)
    return ways + changes * math.log(KIND_CHANGES) + (places - changes) * math.log(1 - KIND_CHANGES)


def battery(token: str) -> tuple[float, float]:
    """P-values of ``token`` under "it is random" and under "it is an ordinary name"."""
    alphabet = next(a for a, fits in ENCODINGS if fits.match(token))
    k, body = len(alphabet), token.rstrip("=").replace("-", "+").replace("_", "/")
    n = len(body)
    if n < 2 or not body.isascii():
        return 0.0, 1.0
    values = np.array([alphabet.find(c) for c in body])
    even = k / n * float((np.bincount(values + 1) ** 2).sum()) - n
    spread = math.sqrt(2 * (k - 1) * (n - 1) / n)
    runs = int((np.diff(values >= k // 2) != 0).sum())
    centred = values - (k - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    tests = (_upper((even - k + 1) / spread), 2 * _upper(abs(runs - (n - 1) / 2) / (math.sqrt(n - 1) / 2)), 2 * _upper(abs(serial)))
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "+" for c in body]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    named = sum(math.exp(_log_chance(j, n - 1)) for j in range(changes))
    same = max(SAME_LETTER, 2 / k)
    repeats = _upper((k * (1 + (n - 1) * same) - n - even) / (spread * math.sqrt(k * same)))
    both = max(1e-300, max(0.0, 1 - named) * repeats)
    return min(1.0, 3 * min(tests)), min(1.0, both * (1 - math.log(both)))


def random_tokens(tokens: list[str]) -> list[bool]:
    """Which of one document's tokens are reported as random."""
    results = [battery(t) for t in tokens]
    mean = sum(map(len, tokens)) / max(1, len(tokens))
    weighed = [p * mean / len(t) for t, (_, p) in zip(tokens, results)]
    limit = 0.0
    for rank, p in enumerate(sorted(weighed), 1):
        if p <= FALSE_DISCOVERIES * rank / len(tokens):
            limit = p
    return [p <= limit and fits >= NOT_RANDOM for p, (fits, _) in zip(weighed, results)]


def apart(tokens: list[re.Match], spans: list[tuple[int, int, int]]) -> list[re.Match]:
    """The tokens that no span (start, kind, end) touches. Tokens are in order and don't overlap."""
    out, ordered, k, reach = [], sorted(spans), 0, 0
    for m in tokens:
        while k < len(ordered) and ordered[k][0] < m.end():
            reach = max(reach, ordered[k][2])
            k += 1
        if reach <= m.start():
            out.append(m)
    return out


class Scanner:
    def __init__(self) -> None:
        self.assignment = re.compile(ASSIGNMENT, re.I | re.A)
        self.access, self.hex, self.token = map(re.compile, (ACCESS_KEY, HEX, TOKEN))

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """Spans (start, number of the kind, end) in order."""
        found = [(m.start(), 0, m.end()) for m in self.assignment.finditer(text) if len(m[2]) >= LEAST_SECRET]
        found += [(m.start(), 1, m.end()) for m in self.access.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in self.hex.finditer(text)]
        free = [m for m in self.token.finditer(text) if not m[0].isalpha() or not (m[0].islower() or m[0].isupper() or m[0].istitle())]
        free = apart(free, found)
        found += [(m.start(), 3, m.end()) for m, hit in zip(free, random_tokens([m[0] for m in free])) if hit]
        return sorted(found)


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in each text: doc_id and spans, an array of (kind, start, end).

    Kinds are assign, access, hex and random; places count characters, the end
    is exclusive, and spans are ordered by start and kind. A row is judged by
    itself, so repeated rows have equal results; NULL text has no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scanner.scan(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the column text replaced by ``mask``; all columns and rows stay."""

    def masked(scanner: Scanner, text: str | None) -> str | None:
        parts, end = [], 0
        for a, _, b in scanner.scan(text or ""):
            if a >= end:
                parts += [text[end:a], mask]
            end = max(end, b)
        return "".join([*parts, text[end:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            texts = pa.array([masked(scanner, t.as_py()) for t in batch.column("text")], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(run, docs.schema)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, base, "documents"))
    known = F.filter("spans", lambda s: s["kind"].isin(*KNOWN_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KNOWN_KINDS), F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
