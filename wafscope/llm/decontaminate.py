"""Finding and removing documents that quote a benchmark.

Each piece of training text becomes one shard with a suffix array: the word
positions sorted by the words that follow them.  Every suffix of every
benchmark item is looked up by binary search, once for all items that share its
words, which finds all its verbatim matches and their places; matches that
continue each other are joined to the longest ones.  The items of a passage are
looked at once per document, however often it stands there.  Only positions followed by enough words of the benchmark's own
vocabulary can match, so only those enter the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.llm.text import ALPHANUMERIC, Words, annotate, mix

WINDOW = 10
BLOCK_BYTES = 32 << 20   # benchmark text that is sent to the tasks at a time
MATCHES = T.ArrayType(T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("item_start", T.IntegerType()), T.StructField("length", T.IntegerType())]))
SPANS = T.ArrayType(T.StructType([T.StructField("low", T.IntegerType()), T.StructField("high", T.IntegerType())]))


class _Tests:
    """The suffixes of the benchmark items: ``depth`` words of each, as vocabulary numbers."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        counts, left = words.counts, words.left()
        self.item = words.documents()
        depth = np.minimum(counts, window)[self.item]
        self.at = np.flatnonzero(left >= depth)
        self.item, self.depth = self.item[self.at], depth[self.at]
        self.start = self.at - words.offsets[self.item]
        self.least = int(self.depth.min()) if len(self.at) else 0
        padded = np.append(numbers + 1, np.zeros(window, np.int64))
        place = np.arange(window)
        keys = np.where(place < self.depth[:, None], padded[self.at[:, None] + place], 0)
        # Suffixes that start with the same words are looked up once.
        _, first, phrase = np.unique(_as_text(keys), return_index=True, return_inverse=True)
        self.keys, self.length = keys[first], self.depth[first]
        self.suffixes = np.argsort(phrase, kind="stable")
        self.bounds = np.append(0, np.cumsum(np.bincount(phrase, minlength=len(first))))

    def suffixes_of(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes of each phrase, and which of ``phrases`` each belongs to."""
        return _ranges(self.bounds[phrases], self.bounds[phrases + 1], self.suffixes)


def _ranges(low: np.ndarray, high: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[low:high]`` of all ranges in a row, and the range of each."""
    n = high - low
    return values[np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())], np.repeat(np.arange(len(n)), n)


def _as_text(numbers: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort alike."""
    rows = np.ascontiguousarray(numbers.astype(">u4"))
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def _matches(words: Words, tests: _Tests, window: int):
    """``(word position, phrase)`` of every verbatim match in the piece."""
    hashes = words.hashes()
    if not len(hashes) or not len(tests.at):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    near = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    number = np.where(tests.vocabulary[near] == hashes, near + 1, 0)
    # How many words of the vocabulary follow each other from here, within the document?
    stop = np.where(number == 0, np.arange(len(number)), len(number))
    stop = np.minimum.accumulate(stop[::-1])[::-1]
    run = np.minimum(stop - np.arange(len(number)), words.left())
    at = np.flatnonzero(run >= tests.least)
    place = np.arange(window)
    padded = np.append(number, np.zeros(window, np.int64))
    rows = np.where(place < run[at, None], padded[at[:, None] + place], 0)
    suffixes = _as_text(rows)
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    top = np.where(place < tests.length[:, None], tests.keys, 0xFFFFFFFF)
    low = np.searchsorted(suffixes, _as_text(tests.keys), side="left")
    high = np.searchsorted(suffixes, _as_text(top), side="right")
    return _ranges(low, high, at[order])


def _new_stretches(doc: np.ndarray, at: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Marks matches, in order of position, but for stretches that stand earlier in their document."""
    if not len(at):
        return np.empty(0, bool)
    first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(doc) > 0)))
    stretch = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(at))))
    place = (at - at[first][stretch]).astype(np.uint64)
    content = np.add.reduceat(mix(mix(phrase.astype(np.uint64)) + place), first)
    _, kept = np.unique(mix(content, 1) + mix(doc[first].astype(np.uint64), 2), return_index=True)
    return np.isin(stretch, kept)


def _covered(words: Words, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word, and the one after the last, of every stretch of words inside a match."""
    size = len(words) + 1
    inside = np.cumsum(np.bincount(at, minlength=size) - np.bincount(at + length, minlength=size))[:-1] > 0
    doc = words.documents()
    joined = inside[1:] & inside[:-1] & (doc[1:] == doc[:-1])
    edge = np.zeros(min(1, len(words)), bool)
    return (np.flatnonzero(inside & ~np.append(edge, joined)),
            np.flatnonzero(inside & ~np.append(joined, edge)) + 1)


def _joined(doc, start, test, tests: _Tests):
    """Join matches that continue each other in both texts to the longest ones."""
    item, item_start, depth = tests.item[test], tests.start[test], tests.depth[test]
    order = np.lexsort((start, start - item_start, item, doc))
    doc, start, item, item_start, depth = (x[order] for x in (doc, start, item, item_start, depth))
    same = ((np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(start) == 1)
            & (np.diff(start - item_start) == 0))
    first = np.flatnonzero(np.append(True, ~same)) if len(doc) else np.empty(0, np.int64)
    n = np.diff(np.append(first, len(doc)))
    return doc[first], start[first], item[first], item_start[first], depth[first] + n - 1


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text",
                        window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``benchmark_items`` and ``matches`` to every document.

    A match is a run of at least ``window`` words that document and item share,
    A-Z and a-z alike; items with fewer words match as a whole.  ``n_hit``
    counts the document's words inside any match.  ``matches`` holds the
    longest runs with their places in both texts, counted in words from 0; of a
    passage that a document repeats, those at its first place.
    Null texts and items without words match nothing; items with equal ids
    count as one.  The benchmark is sent to the tasks, in blocks of
    ``BLOCK_BYTES`` of text, one pass over the documents for each.
    """
    out, parts, spans = docs, [], []
    for block in _blocks(benchmark, item_id, item_text):
        parts.append(f"__matches{len(parts)}")
        spans.append(f"__spans{len(spans)}")
        out = _search(out, block, text, parts[-1], spans[-1], window)
    matches = F.concat(*[F.col(p) for p in parts])
    ends = F.array_sort(F.concat(*[F.col(p) for p in spans]))
    covered = F.aggregate(
        ends, F.struct(F.lit(0).alias("high"), F.lit(0).cast("long").alias("n")),
        lambda a, m: F.struct(
            F.greatest(a["high"], m["high"]).alias("high"),
            (a["n"] + F.greatest(F.lit(0), m["high"] - F.greatest(a["high"], m["low"]))).alias("n")))
    kept = [c for c in out.columns if c not in (*parts, *spans)
            and c.lower() not in ("n_hit", "benchmark_items", "matches")]
    return out.select(
        *kept, covered["n"].alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"])))
        .alias("benchmark_items"), matches.alias("matches"))


def _blocks(benchmark: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of about ``BLOCK_BYTES`` of text; at least one list."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    block, size = [], 0
    for row in items.where("id is not null and text is not null").toLocalIterator():
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row["id"], row["text"]))
        size += len(row["text"])
    yield block


def _search(docs: DataFrame, items: list[tuple[str, str]], text: str, name: str, spans: str,
            window: int) -> DataFrame:
    """Add the longest matches with some items as column ``name``, the words inside them as ``spans``, and ``n_words``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    made: list[_Tests] = []
    fields = {"n_words": T.LongType(), name: MATCHES, spans: SPANS}

    def search(texts: pa.Array) -> list:
        if not made:
            made.append(_Tests(shared.value, window))
        words = Words(texts, ALPHANUMERIC)
        at, phrase = _matches(words, made[0], window)
        order = np.lexsort((phrase, at))
        at, phrase = at[order], phrase[order]
        low, high = _covered(words, at, made[0].length[phrase])
        doc = np.searchsorted(words.offsets, at, side="right") - 1
        new = _new_stretches(doc, at, phrase)
        doc, at = doc[new], at[new]
        test, of = made[0].suffixes_of(phrase[new])
        doc, start, item, item_start, length = _joined(
            doc[of], (at - words.offsets[doc])[of], test, made[0])
        ids = pa.array([i for i, _ in shared.value], pa.string()).take(pa.array(item))
        numbers = [pa.array(x.astype(np.int32)) for x in (start, item_start, length)]
        rows = pa.StructArray.from_arrays([ids, numbers[0], numbers[1], numbers[2]],
                                          names=[f.name for f in MATCHES.elementType])
        of_low = np.searchsorted(words.offsets, low, side="right") - 1
        ends = pa.StructArray.from_arrays(
            [pa.array((x - words.offsets[of_low]).astype(np.int32)) for x in (low, high)], names=["low", "high"])

        def lists(owner, values):
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), values)

        return [words.counts, lists(doc, rows), lists(of_low, ends)]

    return annotate(docs, text, fields, search)


def remove_contaminated(found: DataFrame, columns: list[str]) -> DataFrame:
    """The documents without benchmark text, with the given columns."""
    return found.where(F.col("n_hit") == 0).select(*columns)
