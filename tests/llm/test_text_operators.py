"""The corpus operators against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from wafscope.llm import (decontaminate, language_id, mixing, order_minhash, quality_rules,
                          sharding, site_quality, substring_dedup)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def made_up_rows(n: int = 60) -> list[tuple]:
    """Made-up texts with copies, shared passages, odd spaces, nulls and repeated rows."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(40)] + ["É", "ñandú", "A#b", "|"]
    passage = [rng.choice(words) for _ in range(30)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.choice([0, 1, 4, 12, 25, 80]))]
        if i % 4 == 0:
            text[len(text) // 2:len(text) // 2] = passage
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text), rng.choice(["en", "fr", None]), f"s{i % 3}", "x"))
    long_text = " ".join(rng.choice(words) for _ in range(30_000))
    rows += [(n, None, None, None, None), (n + 1, "", "en", None, None), (n + 2, "a " * 50, "en", "s0", "x"),
             (n + 3, long_text, "en", "s0", "x"), (n + 4, rows[4][1], "en", "s0", "x")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for i, text, *_ in sorted(made_up_rows()):
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        expected[i] = (" ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    found = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found} == expected
    assert sum(n for *_, n in expected.values()) > 100


def test_benchmark_text(spark, docs):
    rows = made_up_rows()
    items = [("a", " ".join(rows[4][1].split()[10:40])), ("b", "W3, w4"), ("c", None), ("d", "..."), ("b", "w7")]
    windows = collections.defaultdict(set)
    split = lambda x: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k:k + n])].add(item)
    for r in decontaminate.find_benchmark_text(
            docs, spark.createDataFrame(items, "item_id string, text string")).collect():
        words, hit, names = split(r["text"]), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k:k + n])):
                    names |= found
                    hit |= set(range(k, k + n))
        assert (r["n_words"], r["n_hit"], r["benchmark_items"]) == (len(words), len(hit), sorted(names))


def test_a_phrase_of_many_items_that_a_text_repeats(spark):
    """Made-up benchmark: 2,000 items start with one instruction, which stands 20,000 times in a text."""
    phrase = " ".join(f"please{k}" for k in range(12))
    items = [(f"{i:04d}", f"{phrase} question {i}") for i in range(2000)]
    rows = [(1, f"{phrase} and " * 20_000), (2, f"so {phrase} question 7 {phrase} question 7"), (3, "none")]
    found = {r["doc_id"]: r for r in decontaminate.find_benchmark_text(
        spark.createDataFrame(rows, "doc_id int, text string"),
        spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert [found[i]["n_hit"] for i in (1, 2, 3)] == [12 * 20_000, 28, 0]
    assert [len(found[i]["benchmark_items"]) for i in (1, 2, 3)] == [2000, 2000, 0]
    assert {(m["start"], m["item_start"], m["length"]) for m in found[1]["matches"]} == {(0, 0, 12)}
    assert [tuple(m) for m in found[2]["matches"] if m["length"] == 14] == [("0007", 1, 0, 14)]


def test_near_duplicates(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    edited, other = base.copy(), base.copy()
    edited[50], edited[200:202] = "new", []
    for k in range(0, 300, 12):   # too many edits to be a near copy
        other[k] = f"x{k}"
    texts = [base, edited, other, base[150:] + base[:150], ["short", "one"], ["Short", "one."], [], None]
    rows = [(i, None if t is None else " ".join(t)) for i, t in enumerate(texts)]
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7}


def test_rules(docs):
    ledger = quality_rules.rule_ledger(docs)
    for r in ledger.join(docs.select("doc_id", "text"), "doc_id").collect():
        words = (r["text"] or "").split()
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        counts, covered = collections.Counter(windows), set()
        for k, window in enumerate(windows):
            if counts[window] > 1:
                covered |= set(range(k, k + 8))
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered))
    table = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(ledger, "base").collect()}
    rows = [r["failed"] & 3 for r in ledger.collect()]
    assert table == {"too_few_words": (sum(f & 1 for f in rows), rows.count(1)),
                     "repeated_words": (sum(f >> 1 for f in rows), rows.count(2))}


def test_mixing_reaches_the_weights(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "'12345' as text",
                                          "if(id % 10 = 0, 'small', 'large') as source")
    mixed = mixing.mix_sources(rows, mixing.repetition_rates(rows, {"small": 1.0, "large": 1.0}))
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(10_000, rel=0.05)
    assert counts["large"] == pytest.approx(10_000, rel=0.05)
    # The counts per document are Poisson-distributed: their variance is their mean.
    small = mixed.where("source = 'small'").groupBy("doc_id").count().collect()
    squares = sum(r["count"] ** 2 for r in small) / 2000 - (counts["small"] / 2000) ** 2
    assert squares == pytest.approx(counts["small"] / 2000, rel=0.15)


def test_shards(docs, scratch):
    rows = sharding.write_shards(docs, f"{scratch}/shards", 4, bucket_bytes=2000)
    found = rows.withColumn("grown", sharding.shard_of("doc_id", 5)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found if r["text"]) == sorted(
        (i, t) for i, t, *_ in made_up_rows() if t)
    for shard in range(4):
        slots = [r["slot"] for r in found if r["shard"] == shard]
        assert sorted(slots) == list(range(len(slots)))
    assert all(r["grown"] in (r["shard"], 4) for r in found)


def test_languages(spark):
    rng = random.Random(5)
    stems = {"aa": ["ta", "ko", "mi", "ruz"], "bb": ["el", "osch", "ung", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(60)), lang)
            for i in range(80) for lang in stems]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    learnt = language_id.language_dictionaries(table.where("doc_id < 40"))
    held = language_id.identify_language(table.where("doc_id >= 40"), learnt)
    assert held.where("lang_pred = lang and not rejected").count() == 80
    no_letter = spark.createDataFrame([(1, "12 !"), (2, None)], "doc_id bigint, text string")
    assert {r["lang_pred"] for r in language_id.identify_language(no_letter, learnt).collect()} == {"und"}


def test_sites_with_few_labels_follow_their_host(spark):
    labelled = spark.createDataFrame(
        [("a", "a1", 1)] * 50 + [("a", "a2", 0)] + [("b", "b1", 0)] * 50, "host string, path string, good int")
    shares, hosts, mean = site_quality.site_shares(labelled)
    share = {r["__path"]: r["__path_share"] for r in shares.collect()}
    assert share["b1"] < share["a2"] < share["a1"]
    assert 0.45 < mean < 0.55



def test_near_copies_that_differ_from_the_first(spark):
    """Of three versions only the neighbours are alike, and the odd one out has the smallest id."""
    rng = random.Random(11)
    rows = []
    for group in range(40):
        middle = [f"g{group}w{k}" for k in range(400)]
        left, right = middle.copy(), middle.copy()
        for k in rng.sample(range(0, 400, 10), 8):
            left[k] = f"g{group}x{k}"
        for k in rng.sample(range(5, 400, 10), 8):
            right[k] = f"g{group}y{k}"
        far = left.copy()
        for k in range(2, 400, 50):
            far[k] = f"g{group}z{k}"
        versions = [far, middle, right] if group % 2 else [far, right, middle]
        rows += [(3 * group + i, " ".join(words)) for i, words in enumerate(versions)]

    def shingles(text):
        words = text.split()
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    sets = [shingles(text) for _, text in rows]
    found = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicate_classes(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    alike = [(a, b) for g in range(0, 120, 3) for a in range(g, g + 3) for b in range(a + 1, g + 3)
             if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert len(alike) >= 40
    assert all(found[a] == found[b] for a, b in alike)


def test_edited_copies_that_resemble_only_their_original(spark):
    """Made-up texts: every copy is near the original, which is not the first, and no copy near another."""
    rng = random.Random(11)
    base = [f"w{rng.randrange(50_000)}" for _ in range(400)]
    texts = []
    for i in range(200):
        copy = base.copy()
        for k in rng.sample(range(0, 400, 5), 8):
            copy[k] = f"x{i}-{k}"
        texts.append(copy)
    texts[137] = base
    sets = [{tuple(t[k:k + 5]) for k in range(396)} for t in texts]
    like = [[len(a & b) / len(a | b) for b in sets] for a in sets]
    assert min(like[137]) >= 0.8
    assert sum(x >= 0.8 for i, row in enumerate(like) for j, x in enumerate(row) if i != j and 137 not in (i, j)) == 0
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    assert {r["class_id"] for r in found.collect()} == {0}


def test_near_copies_in_a_group_of_texts_that_are_mostly_too_different(spark):
    """Made-up texts: edits of a text that is not there, where few pairs reach the similarity."""
    rng = random.Random(7)
    texts = []
    for i in range(40):
        copy = [f"w{k}" for k in range(400)]
        for k in rng.sample(range(2, 400, 5), 5):
            copy[k] = f"x{i}y{k}"
        texts.append(copy)
    sets = [{tuple(t[k:k + 5]) for k in range(396)} for t in texts]
    least = list(range(40))
    for _ in texts:     # each text takes the least number among those like it
        least = [min(n for n, b in zip(least, sets) if len(a & b) >= 0.8 * len(a | b)) for a in sets]
    assert 1 < len(set(least)) < 20
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == dict(enumerate(least))



def test_rows_for_comparing_a_large_group_grow_with_its_documents(spark, monkeypatch):
    """Made-up texts, all edits of one that is not there; comparing them takes no row per pair."""
    rng = random.Random(3)
    rows = []
    for i in range(100):
        copy = [f"w{k}" for k in range(400)]
        for k in rng.sample(range(2, 400, 5), 5):
            copy[k] = f"x{i}y{k}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    compared = []

    def counted(members):
        compared.append(with_candidates(members))
        return compared[-1]

    with_candidates = order_minhash._with_candidates
    monkeypatch.setattr(order_minhash, "_with_candidates", counted)
    whole = sorted(order_minhash.near_duplicate_classes(docs).collect())
    assert 0 < compared[0].count() <= 100 * order_minhash.SKETCHES
    monkeypatch.setattr(order_minhash, "BLOCK", 20)     # a group cut into parts gives the same classes
    assert sorted(order_minhash.near_duplicate_classes(docs).collect()) == whole
    assert {r["class_id"] for r in whole} == {0}


def test_a_corpus_in_one_language_is_kept(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=n)), "en") for i, n in enumerate([2, 10, 60, 200, 900] * 8)]
    docs = spark.createDataFrame([*rows, (99, "12 34", "en")], "doc_id bigint, text string, lang string")
    found = language_id.identify_language(docs, language_id.language_dictionaries(docs)).collect()
    assert [r["doc_id"] for r in found if r["rejected"]] == [99]
    assert all(r["lang_pred"] == "en" and r["score"] > 0.5 for r in found if r["doc_id"] != 99)


def test_copies_of_a_text_take_one_place_in_a_dictionary(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_TEXTS", 3)
    rows = [(f"text number {i % 5}", "en") for i in range(40)]
    learnt = language_id.language_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert len(set(learnt["en"].decode().split("\n"))) == 3


def test_short_texts_are_not_rejected(spark):
    """Made-up languages: a word that both have tells nothing, but its text stays."""
    rng = random.Random(4)
    words = {x: ["".join(rng.choices(letters, k=6)) for _ in range(80)] for x, letters in (("a", "abcdef"), ("b", "uvwxyz"))}
    rows = [(" ".join(rng.choices(words[x], k=80)), x) for x in "ab" for _ in range(20)]
    learnt = language_id.language_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["Q", "qq 12", "", "1 2", None, "mnop " * 40, " ".join(words["b"][:30])]
    found = language_id.identify_language(spark.createDataFrame([(t,) for t in texts], "text string"), learnt).collect()
    assert [r["rejected"] for r in found] == [False, False, True, True, True, True, False]
    assert found[-1]["lang_pred"] == "b"
