"""Token alignment against a plain version, on texts made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from wafscope.llm.token_alignment import Vocabulary, agree_on_links, align_tokens, common_ends, link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    words = ["the", "Unbelievable", "naïve", "it's", "<|endoftext|>", "</s>", "<0x41>", "日本語", "👩‍💻", "x=y;", " ",
             "1234567", "é", "don't", "#$%", "\x1c", "tokenisation", "　"]
    texts = ["".join(w + rng.choice([" ", " ", " ", "  ", "\n", "\n\n ", "\t", ""]) for w in rng.choices(words, k=n))
             for n in (1, 2, 7, 30, 30, 30, 100)]
    return [*texts, None, "", " ", "  the", "the ", texts[3], "ab" * 3000, "=" * 777 + " " * 99, "no ▁ back"]


def plain_alignment(texts: list[str | None]):
    """Groups and links of every text, encoded as a whole."""
    both, out = [Vocabulary(f) for f in FILES], []
    for text in texts:
        ids = [v.encode([text])[0] if text else [] for v in both]
        tokens = [[v.tokens[i] for i in x] for v, x in zip(both, ids)]
        if any(b"".join(t) != f" {text or ''}".encode() for t in tokens):
            out.append(([], collections.Counter()))
            continue
        ends = [np.cumsum([len(t) for t in x]).tolist() for x in tokens]
        groups, low = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            high = [e.index(end) + 1 for e in ends]
            groups.append([x[p:q] for x, p, q in zip(ids, low, high)])
            low = high
        out.append((groups, collections.Counter((a, b) for x, y in groups for a in x for b in y)))
    return out


@pytest.mark.parametrize("held_pairs", [5, 1 << 20])
def test_alignment_equals_a_plain_version(spark, held_pairs):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    aligned = align_tokens(docs, *FILES)
    found = {r["doc_id"]: r for r in agree_on_links(aligned, link_counts(aligned), held_pairs).collect()}
    expected = plain_alignment(texts)
    assert sum(bool(groups) for groups, _ in expected) > 8
    documents = collections.Counter(pair for _, links in expected for pair in links)
    most = collections.Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    for i, (groups, links) in enumerate(expected):
        row = found[i]
        assert row["groups"] == ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups)
        assert (row["n_groups"], row["n_links"]) == (len(groups), links.total())
        assert row["n_best"] == sum(n for p, n in links.items() if documents[p] == most[p[0]])
        assert row["count_sum"] == sum(n * documents[p] for p, n in links.items())


def test_common_ends_of_any_arrays():
    rng = np.random.default_rng(4)
    for _ in range(300):
        size = rng.integers(1, 80)
        a, b = (np.append(np.flatnonzero(rng.random(size) < share) + 1, size + 1) for share in rng.random(2))
        found = common_ends(a, b)
        assert a[found[0] - 1].tolist() == b[found[1] - 1].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "y")], "doc_id long, text string, links string, Groups string")
    aligned = align_tokens(docs, *FILES)
    assert aligned.columns == ["doc_id", "text", "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
    empty = aligned.limit(0)
    assert agree_on_links(empty, link_counts(empty)).count() == 0
    assert pa.types.is_list(aligned.toArrow().column("links").type)
