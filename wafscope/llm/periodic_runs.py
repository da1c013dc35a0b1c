"""Stretches of text that repeat themselves, such as looping model output or stuck templates.

A *run* is a longest stretch of words in which words ``period`` apart are
equal; it holds at least two periods, a *square*.  Words are taken as they are
appended, from left to right.  Whenever a block of 1, 2, 4, ... words is
complete, a catcher waits for it to come back.  Each appended word ends a new
suffix of every such size, which is compared with the two catchers that lie as
far back as a square of that size reaches.  A suffix that equals a caught
block is followed word by word to both sides; if it holds for a whole period,
it is a square, and squares of the same period that touch make one run.

The comparisons of all words of a piece of documents are made together, one
size after the other: two per word and size, and sizes end at a quarter of the
longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wafscope.llm.text import Words, annotate, mix

LEAST_WORDS = 24
LEAST_PERIODS = 3
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_FACTOR = np.uint64(0x9FB21C651E98DF25)
_AT_ONCE = 1 << 21      # words that are compared at a time
_NEVER = np.iinfo(np.int64).max


class _Text:
    """The words of a piece of documents, and the long runs found so far.

    Two places inside runs of the same short period that agree over that
    period also agree up to the end of the first of the two runs, so
    comparisons jump there.
    """

    def __init__(self, words: Words):
        self.words, self.left = words.hashes(), words.left()
        self.place = np.arange(len(words)) - np.repeat(words.offsets[:-1], words.counts)
        self.run = np.full(len(words), -1, np.int32)     # the run around each word, as a row of ``runs``
        self.runs = np.empty((0, 3), np.int64)           # start, end and period
        self.waiting = self.runs

    def know(self, start: np.ndarray, length: np.ndarray, period: np.ndarray, size: int) -> None:
        """Keep new runs, and use those that repeat within half a block of the next ``size``."""
        long = length >= 4 * period
        self.waiting = np.concatenate([self.waiting, np.stack([start, start + length, period], 1)[long]])
        usable = self.waiting[:, 2] * 2 <= size
        for row, (low, high, _) in enumerate(self.waiting[usable], len(self.runs)):
            self.run[low:high] = row
        self.runs = np.concatenate([self.runs, self.waiting[usable]])
        self.waiting = self.waiting[~usable]

    def jump(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How far two places certainly agree, a whole block before them being equal."""
        certain = np.full(len(left), _NEVER)
        around = []
        for last in (left - step, right - step):
            run = self.run[last]
            start, end, period = self.runs[run].T if len(self.runs) else np.zeros((3, len(run)), np.int64)
            behind, ahead = (last + 1 - start, end - last - 1) if step > 0 else (end - last, last - start)
            certain = np.where((run >= 0) & (behind >= period), np.minimum(certain, ahead), 0)
            around.append(period)
        return np.where(around[0] == around[1], certain, 0)

    def agreement(self, left: np.ndarray, right: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words in a row agree from two places on, at most ``room``; ``step`` is 1 or -1."""
        found = np.minimum(self.jump(left, right, step), room)
        active, width = np.flatnonzero(room > found), 1
        while len(active):
            n = np.minimum(min(width, max(1, _AT_ONCE // len(active))), room[active] - found[active])
            first = np.cumsum(n) - n
            ahead = np.arange(n.sum()) - np.repeat(first - found[active], n)
            same = (self.words[np.repeat(left[active], n) + step * ahead]
                    == self.words[np.repeat(right[active], n) + step * ahead])
            stop = np.minimum.reduceat(np.where(same, _NEVER, ahead), first)
            found[active] = np.minimum(stop, found[active] + n)
            active = active[(stop == _NEVER) & (found[active] < room[active])]
            width *= 2
        return found


def _squares(text: _Text, kept: np.ndarray, blocks: np.ndarray, size: int):
    """``(start, length, period)`` of the runs whose squares a catcher of ``size`` words meets.

    ``blocks`` holds a hash of the ``size`` words from each of the ``kept`` words on.
    """
    place = text.place[kept]
    suffix = np.flatnonzero((place >= 2 * size - 1) & (text.left[kept] >= size))
    latest = (place[suffix] - 2 * size + 1) // size * size
    caught = []
    for block in (latest, latest - size):
        period = place[suffix] - block
        at = np.flatnonzero(block >= 0)
        at = at[blocks[suffix[at]] == blocks[suffix[at] - period[at]]]
        caught.append((period[at], kept[suffix[at]] - period[at]))
    period, block = (np.concatenate(x) for x in zip(*caught))
    order = np.lexsort((block, period))
    period, block = period[order], block[order]
    # Neighbouring blocks that came back at the same distance belong together.
    joined = (np.diff(period) == 0) & (np.diff(block) == size) & (np.diff(text.place[block]) == size)
    first, last = (np.flatnonzero(x)[:len(block)] for x in (np.append(True, ~joined), np.append(~joined, True)))
    if not len(block):
        return block, block, block
    period, low, high = period[first], block[first], block[last] + size
    before = text.agreement(low - 1, low + period - 1, text.place[low], -1)
    after = text.agreement(high, high + period, text.left[high - 1] - 1 - period, 1)
    length = high + after - (low - before)
    square = length >= period
    return (low - before)[square], (length + period)[square], period[square]


def _distinct(start: np.ndarray, length: np.ndarray, period: np.ndarray):
    """Each stretch once, with its smallest period: a run also repeats at multiples of that."""
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    return start[new], length[new], period[new]


def find_runs(words: Words, least_words: int = LEAST_WORDS, least_periods: float = LEAST_PERIODS):
    """``(document, start, length, period)`` of all runs, by document, start and period.

    ``period`` is the smallest one of the run, ``start`` counts words from 0.
    """
    if least_periods < 2:
        raise ValueError("a run has at least two periods")
    text, total = _Text(words), np.repeat(words.counts, words.counts)
    kept, blocks, size = np.arange(len(words)), text.words, 1
    found = [(np.empty(0, np.int64),) * 3]
    while True:
        # Squares caught by this size have 4 * size - 2 words or more.
        long = np.flatnonzero(total >= 4 * size - 2)
        if not len(long):
            break
        kept, total, blocks = kept[long], total[long], blocks[long]
        start, length, period = _distinct(*_squares(text, kept, blocks, size))
        some = (length >= least_words) & (length >= least_periods * period)
        found.append((start[some], length[some], period[some]))
        blocks = mix(blocks * _FACTOR + np.append(blocks[size:], np.zeros(min(size, len(blocks)), np.uint64)))
        size *= 2
        text.know(start, length, period, size)
    start, length, period = _distinct(*(np.concatenate(x) for x in zip(*found)))
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    doc = np.searchsorted(words.offsets, start, side="right") - 1
    return doc, start - words.offsets[doc], length, period


def mark_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS,
              least_periods: float = LEAST_PERIODS) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every document.

    ``runs`` lists the runs of at least ``least_words`` words and ``least_periods``
    periods by start and period.  ``collapsed`` is the text with only the first
    period of each run, its words joined by one space.  Words are separated by
    white space and compared as they stand.  A null text has no words, no
    runs and an empty ``collapsed``; columns of these names are replaced.
    """
    def search(texts: pa.Array) -> list:
        words = Words(texts)
        doc, start, length, period = find_runs(words, least_words, least_periods)
        rows = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)],
                                          names=[f.name for f in RUNS.elementType])
        offsets = np.searchsorted(doc, np.arange(len(texts) + 1))
        edges = np.zeros(len(words) + 1, np.int64)
        first = words.offsets[doc] + start
        np.add.at(edges, first + period, 1)
        np.add.at(edges, first + length, -1)
        dropped = np.cumsum(edges) > 0
        collapsed = []
        for i, value in enumerate(texts):
            parts = (value.as_py() or "").encode().split()
            if offsets[i] < offsets[i + 1]:
                gone = dropped[words.offsets[i]:words.offsets[i + 1]]
                parts = [parts[k] for k in np.flatnonzero(~gone)]
            collapsed.append(b" ".join(parts).decode())
        return [words.counts, pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rows), collapsed]

    return annotate(docs, text, {"n_words": T.LongType(), "runs": RUNS, "collapsed": T.StringType()}, search)
