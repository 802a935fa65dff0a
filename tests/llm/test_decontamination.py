"""Benchmark passages against a plain search of every window in every document."""

import re

import pytest

from quarry.llm import decontamination


def _plain(texts, items, window):
    words = lambda text: re.findall(decontamination.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = lambda w, n: [tuple(w[k : k + n]) for k in range(len(w) - n + 1)]
    wanted = [(str(i), set(runs(w, min(len(w), window)))) for i, text in items if (w := words(text))]
    out = {}
    for key, text in texts.items():
        w = words(text)
        hit, names = set(), set()
        for name, windows in wanted:
            n = len(next(iter(windows)))
            for at, run in enumerate(runs(w, n)):
                if run in windows:
                    hit |= set(range(at, at + n))
                    names.add(name)
        out[key] = (len(w), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("part_words", [decontamination.PART_WORDS, 60])
def test_passages_found(spark, texts, monkeypatch, part_words):
    """Windows sent in several parts are found as those sent at once."""
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    monkeypatch.setattr(decontamination, "STRETCH", 25)
    monkeypatch.setattr(decontamination, "LANE", 7)
    base, long = texts[1].split(), texts[12].split()
    items = [
        (1, " ".join(base[20:90])),
        (2, "start " + " -- ".join(base[50:60]).upper() + " end"),
        (3, " ".join(base[50:59]) + " other " + " ".join(base[60:69])),
        (4, " ".join(long[5000:5010])),
        (5, "ONE"),
        (6, "ha ha ha"),
        (7, ""),
        (8, None),
        (9, "é, Ü word"),
        (10, "ends with joined end"),
        (10, "joined end"),
        (11, "-- . --"),
        (5, "ONE"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == _plain(texts, items, decontamination.WINDOW)
    assert {r.doc_id: r.n_hit for r in found}[12] == 10


def test_odd_tables(docs, no_docs, odd_docs):
    benchmark = docs.sparkSession.createDataFrame([(None, "some text"), (2, "again and")], "item_id long, text string")
    assert decontamination.find_passages(no_docs, benchmark).count() == 0
    assert [r["items"] for r in decontamination.find_passages(docs, benchmark.limit(0)).collect()] == [[]] * docs.count()
    rows = decontamination.find_passages(odd_docs, benchmark).collect()
    assert sorted((r.n_hit, r["items"]) for r in rows) == [(2, [""]), (2, ["2"]), (2, ["2"])]
