import re
from collections import Counter

import pytest

from quarry.llm import mixing


def test_quotas_are_split_without_loss(spark):
    """All blocks reach a shard, shards are equally large, and each source's share follows its quota."""
    quotas = {"a": 900, "b": 90, None: 34}
    rows = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source string, quota long"), 3).collect()
    shards, sources = Counter(), Counter()
    for r in rows:
        shards[r.shard] += r.quota
        sources[r.source] += r.quota
    assert sources == quotas
    assert set(shards.values()) == {128}
    assert all(90 <= r.quota <= 125 for r in rows if r.source == "a")
    assert len({r.quota for r in rows if r.source == "b"}) > 1


def test_shards_draw_different_blocks(spark):
    """A source of four blocks with a quota of ten: two passes and the first two blocks of a third."""
    blocks = spark.createDataFrame([("a", b, b + 1, 4) for b in range(4)], "source string, block long, place int, n_blocks long")
    quotas = spark.createDataFrame([("a", 0, 3), ("a", 2, 6), ("a", 3, 1)], "source string, shard int, quota long")
    rows = [tuple(r) for r in mixing.draw_blocks(blocks, quotas).collect()]
    assert Counter(r[3] for r in rows) == {0: 3, 2: 6, 3: 1}
    assert sorted((r[2], r[1]) for r in rows) == [(c, b) for c in (1, 2) for b in range(4)] + [(3, 0), (3, 1)]


def test_a_long_document_does_not_spoil_the_target(spark):
    """Every source has one document of a fifth of its words."""
    rows = [(1000 * s + i, "w " * (2500 if i == 0 else 20 + i % 7), f"s{s:02}") for s in range(12) for i in range(430)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix, sized = mixing.plan_mix(docs)
    taken = Counter()
    for r in mix.collect():
        taken[r.doc_id // 1000] += r.size
    targets = {int(r.source[1:]): r.target for r in sized.select("source", "target").distinct().collect()}
    assert all(taken[s] == pytest.approx(targets[s], rel=0.002) for s in targets)


def test_words_taken_of_each_document(spark, data_root):
    """Sizes, and words taken near the target of each source, over a whole table."""
    base = f"{data_root}/sf0.01"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "source").collect()}
    rows = mixing.documents_mixed(spark, base).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    sizes, taken, told = Counter(), Counter(), {}
    for r in rows:
        source = docs[r.doc_id].source
        assert r.size == len([w for w in re.split(r"[\x20\x09-\x0D]+", docs[r.doc_id].text or "") if w])
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        sizes[source] += r.size
        taken[source] += r.taken
        told[source] = (r.source_size, r.target)
    assert all(told[s][0] == sizes[s] for s in sizes)
    assert sum(t for _, t in told.values()) == pytest.approx(sum(sizes.values()))
    assert all(taken[s] == pytest.approx(told[s][1], rel=0.03) for s in sizes)
