"""Values of whole queries over a table, against plain versions of what they state."""

import hashlib
import os
import re

import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe, licenses, secret_scan

KINDS = {
    "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()}
    return base, texts


def _assert_rows(got, texts, plain):
    got = {r[0]: tuple(r[1:]) for r in got.collect()}
    assert got.keys() == texts.keys()
    assert {i: row for i, row in got.items() if row != plain(texts[i])} == {}


def test_known_forms_of_secrets(spark, table):
    base, texts = table

    def plain(text):
        spans = []
        for nth, (kind, pattern) in enumerate(KINDS.items()):
            for m in pattern.finditer(text):
                if len(m.group(2 if kind == "assign" else 0)) >= LEAST[kind]:
                    spans.append((m.start(), nth, f"{kind}:{m.start()}:{m.end()}"))
        counts = [sum(s[1] == nth for s in spans) for nth in range(3)]
        return (*counts, _sha(",".join(s[2] for s in sorted(spans))))

    found = secret_scan.documents_secrets(spark, base)
    _assert_rows(found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"), texts, plain)


def test_names_of_licenses(spark, table):
    base, texts = table

    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        places = [(k, label) for name, label in NAMES.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()]
        starts = [k for k, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))

    found = licenses.documents_licenses(spark, base)
    _assert_rows(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"), texts, plain)


def test_digests_of_token_ids(spark, table):
    base, texts = table
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()

    def plain(text):
        ids = library.encode(text, add_special_tokens=False).ids
        return len(ids), _sha(b"".join(i.to_bytes(4, "little") for i in ids)), _sha(library.decode(ids, skip_special_tokens=False))

    _assert_rows(bpe.documents_encoded(spark, base).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"), texts, plain)
