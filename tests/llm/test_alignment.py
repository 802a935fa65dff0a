"""Aligned tokens against a plain version that looks at every pair of tokens."""

import os
from collections import Counter, defaultdict

import pytest

from quarry.llm import alignment


def _plain(texts):
    """Results by id, from the tokenizers' own libraries and a loop over all pairs of tokens."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelt = alignment.TokenTexts(alignment.Tokenizers.read())

    def spans(ids, content):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at := at + len(content[i])))
        return out

    links, groups = {}, {}
    for key, text in texts.items():
        a = spans(one.encode(" " + text, add_special_tokens=False).ids, spelt.a_bytes) if text else []
        b = spans(two.encode(text), spelt.b_bytes) if text else []
        if b"".join(spelt.b_bytes[i] for i, *_ in b) != (b" " + text.encode() if text else b""):
            a = b = []
        links[key] = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda tokens, lo, hi: ",".join(str(i) for i, s, e in tokens if lo <= s and e <= hi)
        groups[key] = (len(a), len(b), ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)))
    count = Counter(pair for some in links.values() for pair in set(some))
    most = defaultdict(int)
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return {
        k: (n_a, n_b, text.count("|"), len(links[k]), sum(count[p] == most[p[0]] for p in links[k]), sum(count[p] for p in links[k]), text)
        for k, (n_a, n_b, text) in groups.items()
    }


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 40])
def test_aligned_tokens(spark, texts, monkeypatch, pairs_at_once):
    """Counts sent in several parts give the same sums as counts sent at once."""
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    monkeypatch.setattr(alignment, "TOKENS_AT_ONCE", 500)
    odd = {20: "<|endoftext|> and <s> <0x41>", 21: "low▁line", 22: "日本語 🙂\n\n\ttab", 23: "ﬁ ligature", 24: " ", 25: "a\x00b"}
    texts = {k: t for k, t in {**texts, **odd}.items() if k != 12}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: tuple(r[1:]) for r in alignment.align_tokens(docs, alignment.Tokenizers.read()).collect()}
    assert found == _plain(texts)
    assert found[21][0] == 0 and found[22][0] > 0


def test_odd_tables(docs, no_docs, odd_docs):
    tokenizers = alignment.Tokenizers.read()
    assert alignment.align_tokens(no_docs, tokenizers).count() == 0
    assert sorted(r.n_a for r in alignment.align_tokens(odd_docs, tokenizers).collect()) == [3, 3, 3]
    assert alignment.align_tokens(docs, tokenizers).count() == docs.count()
