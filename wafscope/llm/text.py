"""Whole texts as numpy arrays of words, for the operators that run on Arrow batches.

A batch of documents is cut into pieces of a few megabytes, so the memory of a
task does not depend on the number of documents.  Words are found and hashed
for a whole piece at once; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PIECE_BYTES = 4 << 20
_BASE = np.uint64(0xD1342543DE82EF95)


def _table(seed: int, separators: Iterable[int], lower: bool) -> np.ndarray:
    """A random non-zero 64-bit value per byte, 0 for the bytes between words."""
    values = np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


# Words between white space, as they stand.
SPACED = _table(1, [0x20, *range(0x09, 0x0E)], lower=False)
# The same with A-Z as a-z.
SPACED_LOWER = _table(1, [0x20, *range(0x09, 0x0E)], lower=True)
# Runs of digits, letters and non-ASCII characters, A-Z as a-z.
ALPHANUMERIC = _table(
    1, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)], lower=True)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values (a bijection for each seed)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a piece of documents.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of
    document ``d`` are ``offsets[d]`` up to ``offsets[d + 1]``.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray = SPACED):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
        self.data = data[at[0]:at[-1]]
        at = at - at[0]
        self.table = table
        inside = (table != 0)[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[at] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= edge[1:-1] | ~inside[:-1]
        last[:-1] &= edge[1:-1] | ~inside[1:]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.offsets = np.searchsorted(self.starts, at)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words per document."""
        return np.diff(self.offsets)

    def documents(self) -> np.ndarray:
        """The document of each word, as a position in the piece."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def left(self) -> np.ndarray:
        """Words from each word to the end of its document, itself included."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word."""
        out = np.empty(len(self), np.uint64)
        low = 0
        while low < len(self):
            high = max(low + 1, int(np.searchsorted(self.ends, self.starts[low] + PIECE_BYTES)))
            starts = self.starts[low:high] - self.starts[low]
            data = self.data[self.starts[low]:self.ends[high - 1]]
            spans = np.diff(np.append(starts, len(data)))
            place = np.arange(len(data)) - np.repeat(starts, spans)
            powers = np.full(int(spans.max()) + 1, _BASE)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            out[low:high] = np.add.reduceat(self.table[data] * powers[place], starts)
            low = high
        return mix(out)


def window_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    part, width, power = mix(words, seed), 1, int(_BASE) * (2 * seed + 1) % 2**64
    total, done = None, 0
    while True:
        if size & width:
            if total is None:
                total = part
            else:  # the runs so far stand to the left of this one
                n = len(words) - done - width + 1
                total = total[:n] * np.uint64(power) + part[done:done + n]
            done += width
        if 2 * width > size:
            return mix(total[:len(words) - size + 1])
        part = part[:len(part) - width] * np.uint64(power) + part[width:]
        power = power * power % 2**64
        width *= 2


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece has about ``size`` bytes of text, or one document."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + size)))
            yield batch.slice(low, high - low)
            low = high


def annotate(docs: DataFrame, text: str, fields: dict[str, T.DataType],
             function: Callable[[pa.Array], list], size: int = PIECE_BYTES) -> DataFrame:
    """Add columns computed from whole texts, about ``size`` bytes at a time.

    Columns of the same names are replaced.
    """
    names = {name.lower() for name in fields}
    kept = [c for c in docs.columns if c.lower() not in names]
    # A text column that is itself replaced is passed on under another name.
    own = text if text in kept else "__text"
    source = docs.select(*[docs[c] for c in kept], *([] if own == text else [docs[text].alias(own)]))
    schema = T.StructType([*source.schema.fields[:len(kept)],
                           *[T.StructField(name, kind) for name, kind in fields.items()]])
    added = list(to_arrow_schema(T.StructType(schema.fields[len(kept):])))

    def run(batches):
        for piece in pieces(batches, own, size):
            columns = function(piece.column(own))
            arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                      for c, f in zip(columns, added)]
            yield pa.RecordBatch.from_arrays([*piece.columns[:len(kept)], *arrays], names=schema.names)

    return source.mapInArrow(run, schema)
