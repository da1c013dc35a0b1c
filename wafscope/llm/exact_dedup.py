"""Exact duplicates, found by exchanging compressed fingerprints instead of texts.

Every block of documents sends its sorted fingerprints, cut to about ten bits
more than it takes to number all texts, as Golomb-coded gaps to the owners of
the fingerprints' ranges: some twelve bits per text.  An owner sees which
fingerprints came more than once and answers each block with a bitmap.  A set
bit makes a text a suspect, one in a thousand by chance.  Only the texts of
suspects are shuffled, and compared byte by byte.

Copies within a block or batch are folded into one row with a list of their
ids, so a text that makes up a third of the corpus is one row per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from wafscope.llm.shared import settled, stored
from wafscope.llm.text import pieces

BLOCK = 1 << 18         # texts, at most, whose fingerprints are sent together
OWNED = 1 << 22         # fingerprints, about, that an owner compares at a time
HELD = 1 << 20          # digests of suspects, at most, that every task may hold (about 64 MB)
SPARE_BITS = 10         # of a fingerprint: one other text in 2**10 becomes a suspect by chance


def golomb_encode(values: np.ndarray) -> bytes:
    """Ascending numbers as Golomb-coded gaps (with powers of two as divisors)."""
    gaps = np.diff(values.astype(np.int64), prepend=0)
    low = max(0, int(np.log2(0.69 * values[-1] / len(values) + 1))) if len(values) else 0
    ends = np.zeros(int((gaps >> low).sum()) + len(gaps), np.uint8)
    ends[np.cumsum((gaps >> low) + 1) - 1] = 1
    rests = np.packbits((gaps[:, None] >> np.arange(low)).astype(np.uint8) & 1)
    return bytes([low]) + rests.tobytes() + np.packbits(ends).tobytes()


def golomb_decode(code: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`golomb_encode` made ``code`` from."""
    low, bits = code[0], np.frombuffer(code, np.uint8, offset=1)
    size = (count * low + 7) // 8
    rests = np.unpackbits(bits[:size], count=count * low).reshape(count, low) @ (1 << np.arange(low))
    ends = np.flatnonzero(np.unpackbits(bits[size:]))
    return np.cumsum(((np.diff(ends, prepend=-1) - 1) << low) + rests.astype(np.int64))


def _normal(text: pa.Scalar) -> bytes:
    """The bytes that are compared: A-Z as a-z, null as empty."""
    return (text.as_py() or "").encode().lower()


def _folded(ids: pa.Array, digests: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
    """The place of each distinct digest's first row, and the ids of its rows, greatest first."""
    order = pc.sort_indices(pa.table({"digest": pa.array(digests, pa.binary()), "id": ids}),
                            sort_keys=[("digest", "ascending"), ("id", "descending")]).to_numpy()
    ordered = np.array([digests[i] for i in order], "V32")
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    offsets = pa.array(np.append(first, len(order)).astype(np.int32))
    return order[first], pa.ListArray.from_arrays(offsets, ids.take(pa.array(order)))


def _blocks(source: DataFrame, size: int) -> DataFrame:
    """``(block, digest, ids)``: a row for each distinct text of a block, in the order of the digests."""
    kind = source.schema["id"].dataType

    def run(batches):
        block, ids, digests = TaskContext.get().partitionId() << 24, [], []

        def rows() -> Iterator[pa.RecordBatch]:
            at, lists = _folded(pa.concat_arrays(ids), digests)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), block)), pa.array([digests[i] for i in at], pa.binary()), lists],
                names=["block", "digest", "ids"])

        for batch in batches:
            for low in range(0, batch.num_rows, size):
                part = batch.slice(low, size)
                if len(digests) + part.num_rows > size:
                    yield from rows()
                    block, ids, digests = block + 1, [], []
                ids.append(part.column(0).cast(to_arrow_type(kind)))
                digests += [hashlib.sha256(_normal(x)).digest() for x in part.column(1)]
        if digests:
            yield from rows()

    return source.mapInArrow(run, T.StructType([
        T.StructField("block", T.LongType()), T.StructField("digest", T.BinaryType()),
        T.StructField("ids", T.ArrayType(kind))]))


def _fingerprints(digests: pa.Array, bits: int) -> np.ndarray:
    """The first ``bits`` of each digest as a number; ascending for ascending digests."""
    heads = b"".join(x.as_buffer().to_pybytes()[:8] for x in digests)
    return (np.frombuffer(heads, ">u8") >> np.uint64(64 - bits)).astype(np.int64)


def _messages(blocks: DataFrame, bits: int, owned_bits: int) -> DataFrame:
    """The fingerprints of every block, in one coded message for each owner."""
    def run(batches):
        block, held = None, []

        def messages():
            values = np.concatenate(held)
            owner, first, counts = np.unique(values >> owned_bits, return_index=True, return_counts=True)
            codes = [golomb_encode(values[low:low + n] & ((1 << owned_bits) - 1)) for low, n in zip(first, counts)]
            return pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.array(np.full(len(owner), block)), pa.array(counts),
                 pa.array(codes, pa.binary())], names=["owner", "block", "n", "code"])

        for batch in batches:
            of = batch.column(0).to_numpy()
            values = _fingerprints(batch.column(1), bits)
            edges = np.flatnonzero(np.diff(of, prepend=-1))
            for low, high in zip(edges, np.append(edges[1:], len(of))):
                if of[low] != block and held:
                    yield messages()
                    held = []
                block = of[low]
                held.append(values[low:high])
        if held:
            yield messages()

    # The rows of a block are together: a checkpoint keeps partitions and their order.
    return blocks.select("block", "digest").mapInArrow(run, "owner long, block long, n long, code binary")


def _answer(messages: pa.Table) -> pa.Table:
    """An owner's bitmaps: which fingerprints of each message came more than once?"""
    counts = messages.column("n").to_numpy()
    values = np.concatenate([golomb_decode(c.as_py(), n) for c, n in zip(messages.column("code"), counts)])
    _, which, times = np.unique(values, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    ends = np.cumsum(counts)
    bitmaps = [np.packbits(repeated[low:high]).tobytes() for low, high in zip(ends - counts, ends)]
    return messages.select(["owner", "block", "n"]).append_column("bitmap", pa.array(bitmaps, pa.binary()))


def _marked(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Tell the suspects among the texts of every block by the bitmaps it received."""
    def mark(texts: pa.Table, bitmaps: pa.Table) -> pa.Table:
        texts, bitmaps = texts.sort_by("digest"), bitmaps.sort_by("owner")
        bits = np.concatenate([np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n)
                               for b, n in zip(bitmaps.column("bitmap"), bitmaps.column("n").to_numpy())])
        copies = pc.list_value_length(texts.column("ids")).to_numpy() > 1
        return texts.select(["digest", "ids"]).append_column("suspect", pa.array((bits > 0) | copies))

    schema = T.StructType([blocks.schema["digest"], blocks.schema["ids"], T.StructField("suspect", T.BooleanType())])
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(mark, schema)


def _texts(source: DataFrame) -> DataFrame:
    """``(digest, content, ids)``: the distinct texts of each few megabytes of documents."""
    kind = source.schema["id"].dataType

    def run(batches):
        for piece in pieces(batches, "text"):
            contents = [_normal(x) for x in piece.column(1)]
            digests = [hashlib.sha256(x).digest() for x in contents]
            at, lists = _folded(piece.column(0).cast(to_arrow_type(kind)), digests)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for i in at], pa.binary()) for x in (digests, contents)] + [lists],
                names=["digest", "content", "ids"])

    return source.mapInArrow(run, T.StructType([
        T.StructField("digest", T.BinaryType()), T.StructField("content", T.BinaryType()),
        T.StructField("ids", T.ArrayType(kind))]))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     block: int = BLOCK) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``: a row for every document.

    Texts are equal when they are identical after lower-casing A-Z; a null
    text is an empty one.  Of equal texts the row with the greatest id stays;
    of several rows with that id just one.  Null ids come after all others.
    ``text_sha256`` is the lower-case hex digest of the compared bytes.
    ``block`` texts at most send their fingerprints together.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    blocks = settled(_blocks(source, block))
    bits = min(62, int(np.log2(blocks.count() + 1)) + 1 + SPARE_BITS)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owned_bits = min(int(np.log2(OWNED)) + SPARE_BITS, max(0, bits - int(np.ceil(np.log2(partitions + 1)))))
    answers = (_messages(blocks, bits, owned_bits).groupBy("owner")
               .applyInArrow(_answer, "owner long, block long, n long, bitmap binary"))
    marked = stored(_marked(blocks, answers), "fingerprints")

    # Where the suspects' digests are few, every task holds them and only suspects' texts are shuffled.
    suspects = stored(marked.where("suspect").select("digest").distinct(), "suspected")
    if suspects.count() <= HELD:
        suspects = F.broadcast(suspects)
    texts = stored(_texts(source).join(suspects, "digest", "left_semi")
                   .withColumn("place", F.monotonically_increasing_id()), "suspects")
    groups = texts.groupBy("digest", "content").agg(
        F.sum(F.size("ids")).alias("group_size"),
        F.max(F.struct(F.get("ids", F.lit(0)).alias("id"), "place")).alias("keep")).drop("content")
    copies = texts.select("digest", "place", "ids").join(groups, "digest").select(
        "digest", "group_size", "keep", "place", F.posexplode("ids").alias("n", "id"))
    single = marked.where("not suspect").select("digest", F.explode("ids").alias("id"))
    return (copies.select(F.col("id").alias(doc_id), F.col("keep.id").alias("keep_id"), "group_size",
                          ((F.col("place") == F.col("keep.place")) & (F.col("n") == 0)).alias("kept"), "digest")
            .union(single.select("id", "id", F.lit(1).cast("long"), F.lit(True), "digest"))
            .withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest"))
