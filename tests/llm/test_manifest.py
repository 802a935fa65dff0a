"""Manifests against a tree built in one place."""

from hashlib import sha256

import pytest

from quarry.llm import manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, place int, proof string"


def _hash(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves, fanout):
    """The root, and for each leaf its siblings from its own level up."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][k : k + fanout]) for k in range(0, len(levels[-1]), fanout)])
    proofs = []
    for at in range(len(leaves)):
        siblings = []
        for nodes in levels[:-1]:
            lo = at // fanout * fanout
            siblings += [x for k, x in enumerate(nodes[lo : lo + fanout], lo) if k != at]
            at //= fanout
        proofs.append(siblings)
    return levels[-1][0], proofs


@pytest.mark.parametrize("fanout, block_levels", [(16, 3), (2, 1), (3, 2)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fanout, block_levels):
    """Small fanouts need many rounds of exchange between blocks of unequal trees."""
    for name, value in (("FANOUT", fanout), ("BLOCK_LEVELS", block_levels), ("BLOCK", fanout**block_levels)):
        monkeypatch.setattr(manifest, name, value)
    sizes = {None: 1, "": 2, "a": 37, "b": 9, "z": 1, "é": 18}
    rows, i = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            i += 7
            rows.append((i % 101, source, None if i % 3 else "en", i, None if i % 5 == 0 else f"Text é {i}", 1, "x"))
    docs = spark.createDataFrame(rows, FIELDS).repartition(5)
    found = {r.doc_id: r for r in manifest.build_manifest(docs).withColumn("folded", manifest.fold(manifest.F.col("leaf"), manifest.F.col("proof"))).collect()}

    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = []
    for source in sizes:
        own = sorted(r for r in rows if r[1] == source)
        leaves = [_hash(map(value, r[:5])) for r in own]
        trees.append(([r[0] for r in own], leaves, *_tree(leaves, fanout)))
    root, upper = _tree([t[2] for t in trees], fanout)
    assert len(found) == len(rows)
    for (ids, leaves, subroot, proofs), above in zip(trees, upper):
        for doc_id, leaf, proof in zip(ids, leaves, proofs):
            r = found[doc_id]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaf, subroot, root, root)
            assert "".join(s.left + s.right for s in r.proof) == "".join(proof + above)


def test_changed_documents_do_not_verify(spark):
    docs = spark.createDataFrame([(1, "s", "en", 3, "Abc", 0, ""), (2, "s", "en", 3, "abc", 0, "")], FIELDS)
    proved = manifest.build_manifest(docs, manifest.leaf_digest(text=manifest.F.lower("text")))
    ok = manifest.fold(manifest.F.col("found"), manifest.F.col("proof")) == manifest.F.col("root")
    assert {r.doc_id: r.ok for r in proved.select("doc_id", ok.alias("ok")).collect()} == {1: False, 2: True}


def test_odd_tables(spark):
    row = (1, "s", None, None, "again", 0, "")
    assert manifest.build_manifest(spark.createDataFrame([], FIELDS)).count() == 0
    rows = manifest.build_manifest(spark.createDataFrame([row, row, (None, *row[1:])], FIELDS)).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1
    only = manifest.build_manifest(spark.createDataFrame([row], FIELDS)).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
