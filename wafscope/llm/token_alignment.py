"""Which tokens of two tokenizers stand for the same bytes of a text.

Places where a token of both tokenizers ends cut a text into groups; most
groups hold one token of each.  Along such a stretch the index of the one
tokenizer's tokens differs from the other's by a constant shift, so the two
arrays of token ends are compared at that shift over 1, 2, 4, ... tokens at a
time, until they differ.  The irregular group found there is resolved token by
token, which gives the next shift.

Every pair of tokens in a group is a link.  How many documents hold a pair
linked tells which token of the one vocabulary renders a token of the other.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.llm.shared import stored
from wafscope.llm.text import annotate

PIECE_CACHE = 1 << 19       # different words whose tokens a task remembers
TEXT_BYTES = 1 << 20        # text that is aligned at a time
LANES = 1 << 10             # places from which its alignment begins
HELD_PAIRS = 1 << 20        # pairs, at most, whose counts every task holds
LINKS = T.ArrayType(T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
                                  T.StructField("times", T.LongType())]))
_LARGE_GROUP = 1 << 10      # links of a group, from which equal ones are counted before they are made
# A single space between two words: no token reaches over it.
_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all others for those from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """A tokenizer file (``.json`` byte-level or ``.model``) and the bytes of its tokens."""

    def __init__(self, path: str):
        if path.endswith(".json"):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            encoder, alphabet = Tokenizer.from_file(path), _byte_level_alphabet()
            encoder.encode_special_tokens = True
            self.encode = lambda words: [x.ids for x in encoder.encode_batch_fast(
                [f" {w}" for w in words], add_special_tokens=False)]
            names = sorted((i, name) for name, i in encoder.get_vocab(with_added_tokens=False).items())
            self.tokens = [b""] * (names[-1][0] + 1)
            for i, name in names:
                self.tokens[i] = bytes(alphabet[c] for c in name) if set(name) <= set(alphabet) else name.encode()
        else:
            from sentencepiece import SentencePieceProcessor

            encoder = SentencePieceProcessor(model_file=path)
            self.encode = lambda words: encoder.encode(words, num_threads=1)  # adds the space itself
            self.tokens = [bytes([int(encoder.id_to_piece(i)[3:-1], 16)]) if encoder.is_byte(i)
                           else encoder.id_to_piece(i).replace("▁", " ").encode()
                           for i in range(encoder.get_piece_size())]
        self.lengths = np.array([len(t) for t in self.tokens])
        self.spans_words = any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in self.tokens)


class _Memory:
    """Tokens of words that were encoded before, for both vocabularies."""

    def __init__(self, vocabularies: tuple[Vocabulary, Vocabulary]):
        self.vocabularies = vocabularies
        self.whole = any(v.spans_words for v in vocabularies)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.valid = array("b")
        self.tokens = tuple(array("i") for _ in self.vocabularies)
        self.starts = tuple(array("q", [0]) for _ in self.vocabularies)

    def encode(self, texts: list[str]):
        """For each vocabulary the tokens of all texts, each after a space, and where texts and words begin."""
        if len(self.number) > PIECE_CACHE:
            self.forget()
        words = [([t] if self.whole else _BETWEEN_WORDS.split(t)) if t else [] for t in texts]
        every = list(chain.from_iterable(words))
        new = list(set(every).difference(self.number))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        found = [v.encode(new) for v in self.vocabularies] if new else ([], [])
        for word, *both in zip(new, *found):
            wanted = f" {word}".encode()
            self.valid.append(all(b"".join([v.tokens[i] for i in ids]) == wanted
                                  for v, ids in zip(self.vocabularies, both)))
            for tokens, starts, ids in zip(self.tokens, self.starts, both):
                tokens.extend(ids)
                starts.append(len(tokens))
        number = np.fromiter(map(self.number.__getitem__, every), np.int64, len(every))
        ends = np.append(0, np.cumsum([len(part) for part in words]))
        # A text that either vocabulary can't give back has no tokens.
        bad = np.append(0, np.cumsum(np.array(self.valid, bool)[number] == 0))
        good = np.repeat(bad[ends[1:]] == bad[ends[:-1]], np.diff(ends))
        number, ends = number[good], np.append(0, np.cumsum(good))[ends]
        out = []
        for tokens, starts in zip(self.tokens, self.starts):
            tokens, starts = np.array(tokens), np.array(starts)
            n = np.diff(starts)[number]
            first = np.append(0, np.cumsum(n))
            out.append((tokens[np.repeat(starts[number] - first[:-1], n) + np.arange(first[-1])], first[ends], first))
        return out


def common_ends(a: np.ndarray, b: np.ndarray, lanes: tuple[np.ndarray, np.ndarray] | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each kind end at or before each place where both have one that ends.

    ``a`` and ``b`` are the ascending ends of the tokens, the last being equal.
    ``lanes`` may hold places in both, from 0 on, before which ends are known to be
    equal; what lies between them is then searched side by side.
    """
    # The last numbers differ, so that every stretch ends.
    left, right = np.append(a, -1), np.append(b, -2)
    i, j = (x.copy() for x in lanes or (np.zeros(1, np.int64),) * 2)
    stop, irregular = np.append(i[1:], len(a)), []
    active = np.flatnonzero(i < stop)
    while len(active):
        # Compare 1, 2, 4, ... ends at the current shift, up to the first that differ.
        probing, width = active, 1
        while len(probing):
            ahead = np.arange(width)
            differ = (left.take(i[probing, None] + ahead, mode="clip")
                      != right.take(j[probing, None] + ahead, mode="clip"))
            equal = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
            i[probing] += equal
            j[probing] += equal
            probing = probing[(equal == width) & (i[probing] < stop[probing])]
            width *= 2
        active = active[i[active] < stop[active]]
        first = i[active], j[active]
        apart = active
        while len(apart):
            x, y = left[i[apart]], right[j[apart]]
            i[apart] += x < y
            j[apart] += x > y
            apart = apart[x != y]
        irregular.append((*first, i[active], j[active]))
        i[active] += 1
        j[active] += 1
        active = active[i[active] < stop[active]]
    starts = np.concatenate([np.stack(x, 1) for x in irregular] or [np.empty((0, 4), np.int64)])
    found = []
    for size, low, high in ((len(a), starts[:, 0], starts[:, 2]), (len(b), starts[:, 1], starts[:, 3])):
        inside = np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1)
        found.append(np.flatnonzero(np.cumsum(inside)[:-1] == 0) + 1)
    return found[0], found[1]


@functools.lru_cache(1)
def _all_numerals(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers of up to ``width`` digits with room for a mark, and which of them are shown."""
    numbers, powers = np.arange(10 ** width)[:, None], 10 ** np.arange(width)[::-1]
    chars = np.append(numbers // powers % 10 + ord("0"), numbers, axis=1).astype(np.uint8)
    return chars, np.append((numbers >= powers) | (powers == 1), numbers >= 0, axis=1)


def _notation(a, b, ends_a, ends_b, docs: np.ndarray) -> pa.Array:
    """The groups of each document as ``1,2|3;4|5,6``; ``docs`` has the first group of each, and the end."""
    n_a, n_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    # Tokens of a group follow each other: those of the first vocabulary, then those of the second.
    ids[np.arange(len(a)) + np.repeat(ends_b - n_b, n_a)] = a
    ids[np.arange(len(b)) + np.repeat(ends_a, n_b)] = b
    ends = ends_a + ends_b
    marks[ends - n_b - 1] = ord("|")
    marks[ends - 1] = ord(";")
    tokens = np.append(0, ends)[docs]
    marks[tokens[1:][np.diff(tokens) > 0] - 1] = 0
    chars, shown = _all_numerals(len(str(ids.max())) if len(ids) else 1)
    chars, shown = chars[ids], shown[ids]
    chars[:, -1], shown[:, -1] = marks, marks > 0
    offsets = np.append(0, np.cumsum(shown.sum(axis=1, dtype=np.int64)))[tokens]
    return pa.LargeStringArray.from_buffers(len(docs) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(chars[shown])).cast(pa.string())


def _pairs(group_a, a, group_b, b, bits: int):
    """All pairs of numbers from the same group; groups are ascending."""
    low, high = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, side="right")
    n = high - low
    other = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return np.repeat(group_a, n), np.repeat(a, n) << bits | b[other], np.repeat(np.arange(len(a)), n), other


def _links(a, b, ends_a, ends_b, docs: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct linked pairs of each document with their number, and that of all its links."""
    a, b = a.astype(np.int64), b.astype(np.int64)
    n_a, n_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    bits = int(b.max(initial=1)).bit_length()
    of_pair = int(a.max(initial=1)).bit_length() + bits
    doc = np.repeat(np.arange(len(docs) - 1), np.diff(docs)) << of_pair
    size = n_a * n_b
    single = np.flatnonzero(size == 1)
    keys = [doc[single] | a[ends_a[single] - 1] << bits | b[ends_b[single] - 1]]
    of_a, of_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
    some = (size > 1) & (size <= _LARGE_GROUP)
    group, pair, _, _ = _pairs(of_a[some[of_a]], a[some[of_a]], of_b[some[of_b]], b[some[of_b]], bits)
    keys, times = np.unique(np.concatenate([*keys, doc[group] | pair]), return_counts=True)
    large = size > _LARGE_GROUP
    if large.any():  # their tokens are counted before they are paired
        (x, times_a), (y, times_b) = (np.unique(g[large[g]] << 32 | ids[large[g]], return_counts=True)
                                      for g, ids in ((of_a, a), (of_b, b)))
        low = (1 << 32) - 1
        group, pair, at_a, at_b = _pairs(x >> 32, x & low, y >> 32, y & low, bits)
        keys, at = np.unique(np.append(keys, doc[group] | pair), return_inverse=True)
        more = np.append(times, times_a[at_a] * times_b[at_b])
        times = np.zeros(len(keys), np.int64)
        np.add.at(times, at, more)
    pair = keys & ((1 << of_pair) - 1)
    rows = pa.StructArray.from_arrays(
        [pa.array((pair >> bits).astype(np.int32)), pa.array((pair & ((1 << bits) - 1)).astype(np.int32)),
         pa.array(times)], names=[f.name for f in LINKS.elementType])
    offsets = np.searchsorted(keys, np.arange(len(docs)) << of_pair).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows), np.diff(np.append(0, np.cumsum(size))[docs])


def align_tokens(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` to every document.

    ``first`` and ``second`` are paths of tokenizer files on every machine; texts
    are encoded after a space and without special tokens.  ``groups`` lists the
    token ids as ``1,2|3;4|5,6``, and ``links`` the distinct linked pairs with how
    often each occurs.  A text that is null or empty, or that the tokens of either
    vocabulary don't spell out exactly, has no tokens.  Columns of these names are replaced.
    """
    made: list[_Memory] = []

    def align(texts: pa.Array) -> list:
        if not made:
            made.append(_Memory((Vocabulary(first), Vocabulary(second))))
        (a, docs_a, words_a), (b, docs_b, words_b) = made[0].encode(texts.to_pylist())
        ends = [np.cumsum(v.lengths[ids]) for v, ids in zip(made[0].vocabularies, (a, b))]
        # Texts end together, so all of them are aligned as one, from many words on at a time.
        every = max(1, len(words_a) // LANES)
        ends_a, ends_b = common_ends(*ends, (words_a[:-1:every], words_b[:-1:every]))
        groups = np.searchsorted(ends_a, docs_a, side="right") if len(ends_a) else docs_a
        links, n_links = _links(a, b, ends_a, ends_b, groups)
        return [np.diff(docs_a), np.diff(docs_b), np.diff(groups), n_links,
                _notation(a, b, ends_a, ends_b, groups), links]

    long = {name: T.LongType() for name in ("n_a", "n_b", "n_groups", "n_links")}
    return annotate(docs, text, {**long, "groups": T.StringType(), "links": LINKS}, align, TEXT_BYTES)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(a, b, n, best)``: in how many documents each pair is linked, and whether none of ``a`` is in more."""
    pairs = (aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
             .agg(F.count(F.lit(1)).alias("n")))
    pairs = stored(pairs, "token-pairs")
    most = pairs.groupBy(F.col("a").alias("of")).agg(F.max("n").alias("most"))
    return stored(pairs.join(most, F.col("a") == F.col("of")).select("a", "b", "n", (F.col("n") == F.col("most"))
                                                                     .alias("best")), "token-links")


def _held(counts: DataFrame, limit: int) -> tuple[int, pa.Table]:
    """The pairs in at least so many documents that ``limit`` are left at most."""
    sizes = {r["size"]: r["pairs"] for r in counts.groupBy(F.floor(F.log2("n")).alias("size"))
             .agg(F.count(F.lit(1)).alias("pairs")).collect()}
    least, kept = max(sizes, default=0) + 1, 0
    while least > 0 and kept + sizes.get(least - 1, 0) <= limit:
        least -= 1
        kept += sizes.get(least, 0)
    return 1 << least, counts.where(F.col("n") >= 1 << least).toArrow()


def agree_on_links(aligned: DataFrame, counts: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to documents that :func:`align_tokens` returned.

    ``n_best`` counts the links whose pair is the most usual one for its first token
    (ties included), and ``count_sum`` adds up the numbers of documents of all links.
    Every task holds the most usual ``held_pairs`` pairs; rarer ones are joined, none
    of which is frequent.
    """
    least, usual = _held(counts, held_pairs)
    keys = usual.column("a").to_numpy().astype(np.int64) << 32 | usual.column("b").to_numpy()
    order = np.argsort(keys)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (keys[order], usual.column("n").to_numpy()[order], usual.column("best").to_numpy()[order]))
    names = [c for c in aligned.columns if c.lower() not in ("n_best", "count_sum", "links")]
    schema = T.StructType([*(aligned.schema[c] for c in names), T.StructField("n_best", T.LongType()),
                           T.StructField("count_sum", T.LongType()), T.StructField("__rare", LINKS)])

    def look_up(batches):
        known, counted, is_best = shared.value
        for batch in batches:
            links = batch.column("links")
            flat, n = links.flatten(), np.diff(links.offsets.to_numpy())
            a, b, times = (x.to_numpy() for x in flat.flatten())
            key, doc = a.astype(np.int64) << 32 | b, np.repeat(np.arange(len(n)), n)
            at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
            found = known[at] == key if len(known) else np.zeros(len(key), bool)
            at, of, times = at[found], doc[found], times[found]
            sums = np.zeros((2, len(n)), np.int64)
            np.add.at(sums[0], of, times * is_best[at])
            np.add.at(sums[1], of, times * counted[at])
            rare = np.append(0, np.cumsum(~found))[np.append(0, np.cumsum(n))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(sums[0]), pa.array(sums[1]),
                 pa.ListArray.from_arrays(pa.array(rare), flat.filter(pa.array(~found)))], names=schema.names)

    scored = stored(aligned.mapInArrow(look_up, schema).withColumn("__row", F.monotonically_increasing_id()),
                    "token-scores")
    rare = scored.select(F.col("__row").alias("__of"), F.explode("__rare").alias("link")).select("__of", "link.*")
    more = (rare.join(counts.where(F.col("n") < least), ["a", "b"]).groupBy("__of")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("__best"),
                 F.sum(F.col("times") * F.col("n")).alias("__sum")))
    return scored.join(more, F.col("__row") == F.col("__of"), "left").select(
        *names, (F.col("n_best") + F.coalesce("__best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("__sum", F.lit(0))).alias("count_sum"))
