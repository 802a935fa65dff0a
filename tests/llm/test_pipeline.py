"""What each stage from raw documents to token ids decides. Texts and credentials are made up for the tests."""

import corpus_pipeline as pipeline


def _words(seed, n):
    return [f"w{(seed * 7919 + k * k * 31 + k) % 10007}" for k in range(n)]


def test_quality_keeps_good_documents(spark, data_root):
    base = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = pipeline.good_documents(spark, docs, base)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    labels = spark.read.parquet(f"{base}/labels.parquet").join(docs, "doc_id", "left_semi").collect()
    right = sum((r.doc_id in ids) == (r.quality == 1) for r in labels)
    assert right / len(labels) > 0.9


def test_one_document_of_each_group_stays(spark):
    base = _words(1, 200)
    near, far = base.copy(), base.copy()
    near[100] = "changed"
    for k in range(0, 200, 10):
        far[k] = "changed"
    rows = [(5, " ".join(base)), (3, " ".join(base)), (8, " ".join(near)), (9, " ".join(far)), (10, " ".join(_words(2, 50))), (11, None), (12, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = pipeline.one_of_each_group(spark, docs, "").collect()
    # 5 and 8 are (nearly) equal to 3; 9 shares too few shingles with it.
    assert {r.doc_id for r in kept} == {3, 9, 10, 11, 12, None} and len(kept) == 6


def test_secrets_are_masked_and_lengths_counted_anew(spark):
    rows = [(1, "my password: hunter2hunter2 ok", 30), (2, "nothing here", 12), (3, None, None)]
    got = {r.doc_id: r for r in pipeline.secrets_masked(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), "").collect()}
    assert "hunter2" not in got[1].text and got[1].text.endswith(" ok") and got[1].n_chars == len(got[1].text)
    assert got[2].text == "nothing here" and got[2].n_chars == 12


def test_mixed_documents_keep_their_columns(spark):
    rows = [(i, f"{i} " * 10, "ab"[i % 2], 30) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    mixed = pipeline.sources_mixed(spark, docs, "").collect()
    assert {tuple(r) for r in mixed} <= set(rows)
    # The second source weighs twice as much as the first.
    assert abs(sum(r.source == "b" for r in mixed) - 40 * 2 / 3) <= 1
