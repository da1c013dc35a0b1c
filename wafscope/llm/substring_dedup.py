"""Removal of passages that already stand earlier in the corpus.

A word is removed when it lies in a window of consecutive words whose sequence
also starts earlier: in a document with a smaller id, or earlier in the same
document.  Two passes find those windows without sorting all of them:

1. Every task counts its windows in a count-min sketch.  The merged sketches
   can only overestimate a count, so a window that repeats is never missed.
2. The windows estimated to repeat -- a few percent of all -- are grouped
   exactly, by a 96-bit hash of their words.

To keep the sketch small, windows are counted through an anchor: the least of
the hashes of the eleven-word (for windows of twenty) runs in the window.
Equal windows have equal anchors at distinct places, so an anchor occurs at
least as often as each of its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.llm.text import Words, mix, pieces, window_hashes

WINDOW = 20
ROWS = 2                # hash rows of the sketch
MIN_BITS, MAX_BITS = 20, 30   # log2 of the cells per row; a cell is one bit in the merged sketch
SLICE_BITS = 20         # cells that are merged at a time
_ID = "__id"


def _extreme(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The least or greatest of each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:-rest], values[rest:]) if rest else values


def _anchors(words: Words, hashes: np.ndarray, window: int):
    """The anchor of each window start, and the hashes of all places that are anchors."""
    run = window // 2 + 1
    span = window - run + 1
    grams = window_hashes(hashes, run)
    if len(hashes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    anchors = _extreme(grams, span, np.minimum)
    # Windows must not reach into the next document; 0 is below every real anchor.
    inside = words.left()[:len(anchors)] >= window
    pad = np.zeros(span - 1, np.uint64)
    highest = _extreme(np.concatenate([pad, np.where(inside, anchors, 0), pad]), span, np.maximum)
    return np.where(inside, anchors, 0), grams[(highest == grams) & (grams != 0)]


def _cells(anchors: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(anchors, 11 + row) >> np.uint64(64 - bits)


def _sketch(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Bits of the merged sketch, ``ROWS`` x 2**bits: is the count estimated at 2 or more?"""
    local = (1 << SLICE_BITS) - 1

    def count(batches):
        for piece in pieces(batches, "text"):
            words = Words(piece.column("text"))
            _, found = _anchors(words, words.hashes(), window)
            for row in range(ROWS):
                cells, counts = np.unique(_cells(found, row, bits), return_counts=True)
                part = (cells >> np.uint64(SLICE_BITS)).astype(np.int64) + (row << (bits - SLICE_BITS))
                edges = np.flatnonzero(np.diff(part, prepend=-1))
                for low, high in zip(edges, np.append(edges[1:], len(part))):
                    small = (cells[low:high] & np.uint64(local)).astype(np.uint32)
                    # The steps between ascending cells are small numbers, which compress well.
                    steps = [np.diff(x, prepend=np.uint32(0)).tobytes()
                             for x in (small, small[counts[low:high] > 1])]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part[low]], pa.int64()),
                        "cells": pa.array(steps[:1], pa.binary()), "again": pa.array(steps[1:], pa.binary())})

    def merge(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells, again in zip(*[c.to_pylist() for c in batch.columns]):
                total = sums.setdefault(part, np.zeros(1 << SLICE_BITS, np.uint8))
                cells, again = (np.cumsum(np.frombuffer(x, np.uint32)) for x in (cells, again))
                total[cells] = np.minimum(total[cells] + 1, 2)
                total[again] = 2
        for part, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int64()),
                "bits": pa.array([np.packbits(total > 1, bitorder="little").tobytes()], pa.binary())})

    partial = docs.select("text").mapInArrow(count, "part long, cells binary, again binary")
    merged = partial.repartition("part").mapInArrow(merge, "part long, bits binary")
    out = np.zeros((ROWS << bits) >> 3, np.uint8)
    size = (1 << SLICE_BITS) >> 3
    for row in merged.toLocalIterator():
        out[row["part"] * size:(row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows ``(__id, start, n)`` that also start earlier in the corpus.

    ``docs`` has the columns ``__id`` and ``text``.
    """
    spark = docs.sparkSession
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About eight cells for each anchor (one word in five), words having six characters.
    bits = int(np.clip(np.ceil(np.log2(max(chars, 1) / 4)), MIN_BITS, MAX_BITS))
    sketch = spark.sparkContext.broadcast(_sketch(docs, window, bits))
    schema = T.StructType([T.StructField("h1", T.LongType()), T.StructField("h2", T.IntegerType()),
                           docs.schema[_ID], T.StructField("start", T.IntegerType()),
                           T.StructField("n", T.IntegerType())])

    def repeated(anchors: np.ndarray) -> np.ndarray:
        hit = anchors != 0
        for row in range(ROWS):
            cell = _cells(anchors, row, bits) + np.uint64(row << bits)
            hit &= (sketch.value[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 > 0
        return hit

    def candidates(batches):
        for piece in pieces(batches, "text"):
            piece = piece.take(pc.sort_indices(piece.column(0), null_placement="at_start"))
            words = Words(piece.column("text"))
            hashes = words.hashes()
            anchors, _ = _anchors(words, hashes, window)
            change = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
            at = np.flatnonzero(np.repeat(repeated(anchors[change]),
                                          np.diff(np.append(change, len(anchors)))))
            if not len(at):
                continue
            h1, h2 = window_hashes(hashes, window, 1)[at], window_hashes(hashes, window, 2)[at]
            doc = np.searchsorted(words.offsets, at, side="right") - 1
            start = at - words.offsets[doc]
            # Rows that share an id count as one document: equal places are not earlier.
            ids = piece.column(0).dictionary_encode("encode").indices.to_numpy()[doc]
            order = np.lexsort((start, ids, h2, h1))
            h1s, h2s = h1[order], h2[order]
            new = np.append(True, (h1s[1:] != h1s[:-1]) | (h2s[1:] != h2s[:-1]))
            first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
            known = np.empty(len(at), bool)
            known[order] = (ids[first] != ids[order]) | (start[first] != start[order])
            # Runs of windows known to start earlier in this piece need one row.
            joined = known & np.append(False, known[:-1] & (np.diff(at) == 1) & (np.diff(doc) == 0))
            keep = np.flatnonzero(~joined)
            n = np.where(known[keep], np.diff(np.append(keep, len(at))), 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(h1[keep].view(np.int64)), pa.array(h2[keep].astype(np.int32)),
                 piece.column(0).take(pa.array(doc[keep])), pa.array(start[keep].astype(np.int32)),
                 pa.array(n.astype(np.int32))], names=schema.names)

    found = docs.select(_ID, "text").mapInArrow(candidates, schema)
    # n is 0 for a window that is still to be compared with those of other pieces.
    place = Window.partitionBy("h1", "h2").orderBy(_ID, "start")
    return (found.withColumn("place", F.rank().over(place)).where("n > 0 or place > 1")
            .select(_ID, "start", F.greatest("n", F.lit(1)).alias("n")))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Replace ``text`` by its kept words, joined by one space; add ``n_words`` and ``n_removed``.

    A null text becomes an empty one.  Texts shorter than ``window`` words stay
    whole.  Rows with the same id count as one document, and a null id comes
    before all others.
    """
    source = docs.select(F.col(doc_id).alias(_ID), F.col(text).alias("text"))
    spans = (repeated_windows(source, window).groupBy(F.col(_ID).alias("__of"))
             .agg(F.collect_list(F.struct("start", "n")).alias("__spans")))
    joined = docs.join(spans, docs[doc_id].eqNullSafe(spans["__of"]), "left").drop("__of")
    return _strip(joined, docs.columns, text, window)


def _strip(joined: DataFrame, columns: list[str], text: str, window: int) -> DataFrame:
    """Cut the windows in ``__spans`` out of the texts."""
    schema = T.StructType([f for f in joined.schema if f.name in columns and f.name != text
                           and f.name.lower() not in ("n_words", "n_removed")]
                          + [T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()),
                             T.StructField("n_removed", T.LongType())])
    others = schema.names[:-3]

    def strip(batches):
        for piece in pieces(batches, text):
            texts, totals, removed = [], [], []
            for value, spans in zip(piece.column(text), piece.column("__spans")):
                words = (value.as_py() or "").encode().split()
                totals.append(len(words))
                if spans.is_valid:
                    flat = spans.values.flatten()
                    start, n = (x.to_numpy().astype(np.int64) for x in flat)
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, np.minimum(start, len(words)), 1)
                    np.add.at(edges, np.minimum(start + n + window - 1, len(words)), -1)
                    words = [w for w, gone in zip(words, np.cumsum(edges[:-1]) > 0) if not gone]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [*[piece.column(c) for c in others], pa.array(texts, pa.string()),
                 pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    return joined.mapInArrow(strip, schema)
