"""Near-duplicate documents by order MinHash and alignment.

MinHash samples shared pieces of two texts and forgets where they stood.
Order MinHash takes, for each of several hash functions, the two least
five-word shingles of a text -- the n-th occurrence of a shingle being a
shingle of its own -- and keeps them in text order, so texts agree when they
share both the pieces and their order, as edited copies do.

The documents of a group that share a sketch are linked to its centre, never to
each other, so a group of any size needs one link per member.  The centre is
the document whose sketches are the most frequent ones: an original shares more
of them with its edited copies than these do with each other.  Every link is
then verified by aligning the two shingle sequences in a band, and the classes
are the connected components of the links that hold.

Near copies may both differ too much from the centres of their groups.  So every
pair of documents that agree in enough sketches and are still in different
classes is then compared as well.  Large groups are cut into blocks for that,
which bound the memory of a task; each block brings the shingles of a document once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.llm.components import connected_components
from wafscope.llm.shared import settled, stored
from wafscope.llm.text import ALPHANUMERIC, Words, annotate, mix, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
LEAST_AGREEING = 3      # of the sketches; pairs at the threshold agree in ten on average
BLOCK = 1024            # documents of a large group that are compared with as many others at a time
STRIP = 256             # documents whose sketches are compared with those of a block at a time
COLUMNS = 4096          # shingles of a block that are compared at a time
BLOCK_KEY = ("k", "value", "part", "other")
_GREATEST = np.uint64(2**64 - 1)


def _content(words: Words, hashes: np.ndarray, seed: int) -> np.ndarray:
    """A hash of each document's whole word sequence, 0 without words."""
    place = np.arange(len(words)) - np.repeat(words.offsets[:-1], words.counts)
    terms = mix(mix(hashes, seed) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95), seed)
    total = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
    return total[words.offsets[1:]] - total[words.offsets[:-1]]


def _labelled(shingles: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Tell the occurrences of a shingle within a document apart."""
    keys = mix(shingles + mix(doc.astype(np.uint64), 5))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    runs = np.flatnonzero(new)
    occurrence = np.empty(len(keys), np.uint64)
    occurrence[order] = np.arange(len(keys)) - runs[np.cumsum(new) - 1]
    return mix(shingles + mix(occurrence, 6))


def _sketches(words: Words, hashes: np.ndarray) -> np.ndarray:
    """``SKETCHES`` values per document from its two least shingles, in text order."""
    n_docs = len(words.counts)
    out = np.zeros((n_docs, SKETCHES), np.uint64)
    at = np.flatnonzero(words.left()[:max(0, len(words) - SHINGLE + 1)] >= SHINGLE)
    if not len(at):
        return out
    doc = np.searchsorted(words.offsets, at, side="right") - 1
    labelled = _labelled(window_hashes(hashes, SHINGLE)[at], doc)
    first = np.flatnonzero(np.append(True, np.diff(doc) != 0))
    have, counts = doc[first], np.diff(np.append(first, len(doc)))
    for k in range(SKETCHES):
        values = (labelled ^ (labelled >> np.uint64(29))) * np.uint64(2 * int(mix(np.uint64([k]))[0] >> np.uint64(1)) + 1)
        least = np.minimum.reduceat(values, first)
        one = np.flatnonzero(values == np.repeat(least, counts))
        values[one] = _GREATEST
        second = np.minimum.reduceat(values, first)
        two = np.flatnonzero((values == np.repeat(second, counts)) & (values != _GREATEST))
        place_one = np.zeros(len(first), np.int64)
        place_two = np.full(len(first), -1)
        group = np.repeat(np.arange(len(first)), counts)
        place_one[group[one]], place_two[group[two]] = one, two
        second = np.where(place_two < 0, np.uint64(0), second)  # a single shingle
        swapped = (place_two >= 0) & (place_two < place_one)
        a, b = np.where(swapped, second, least), np.where(swapped, least, second)
        out[have, k] = mix(mix(a, 1) + b, k)
    return out


def _mark(texts: pa.Array) -> list:
    words = Words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    sketches = _sketches(words, hashes)
    some = (words.counts >= SHINGLE)
    offsets = np.append(0, np.cumsum(some) * SKETCHES).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(sketches[some].ravel().view(np.int64)))
    return [_content(words, hashes, 1).view(np.int64), _content(words, hashes, 2).view(np.int64),
            words.counts, lists]


def indel_distances(left: list[np.ndarray], right: list[np.ndarray], limits: np.ndarray) -> np.ndarray:
    """Insertions and deletions that turn ``left[i]`` into ``right[i]``, limit + 1 if beyond it.

    Pairs are aligned together, row by row, in a band around the diagonal that
    is widened fourfold for those whose distance does not fit in it.
    """
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right)]).reshape(-1, 2)
    out = limits + 1
    todo = np.flatnonzero(np.abs(sizes[:, 0] - sizes[:, 1]) <= limits)
    band = 16
    while len(todo):
        todo = todo[np.argsort(sizes[todo].max(axis=1), kind="stable")]
        beyond, low = [], 0
        while low < len(todo):
            high = low + 1
            while high < len(todo) and (high - low) * (sizes[todo[high]].max() + 2 * band) < 1 << 20:
                high += 1
            group = todo[low:high]
            found = _banded([left[i] for i in group], [right[i] for i in group], sizes[group], band)
            fits = (found <= band) & (found <= limits[group])
            out[group[fits]] = found[fits]
            beyond.append(group[(found > band) & (limits[group] > band)])
            low = high
        todo = np.concatenate(beyond)
        band *= 4
    return out


def _banded(left, right, sizes, band: int) -> np.ndarray:
    """Distances of some pairs; those above ``band`` are only known to be above."""
    far = 1 << 29
    rows, width = len(left), 2 * band + 1
    longest = int(sizes.max()) if rows else 0
    a = np.full((rows, longest), -1, np.int64)
    b = np.full((rows, longest + width + 1), -2, np.int64)
    for i in range(rows):
        a[i, :len(left[i])] = left[i]
        b[i, band:band + len(right[i])] = right[i]
    offset = np.arange(width, dtype=np.int32)
    now = np.broadcast_to(np.where(offset >= band, offset - band, far).astype(np.int32), (rows, width))
    shift = sizes[:, 1] - sizes[:, 0] + band
    out = np.full(rows, far)
    inside = (shift >= 0) & (shift < width)
    for i in range(longest + 1):
        done = np.flatnonzero(inside & (sizes[:, 0] == i))
        out[done] = now[done, shift[done]]
        if i == longest:
            break
        below = np.full((rows, width), far, np.int32)
        below[:, :-1] = now[:, 1:] + 1
        same = b[:, i:i + width] == a[:, i, None]
        now = np.minimum(below, np.where(same, now, far)) - offset
        now = np.minimum.accumulate(now, axis=1) + offset
    return out


def _shared(left: np.ndarray, right: np.ndarray) -> int:
    """How many values two arrays have in common, repeated ones as often as both have them."""
    values, counts = np.unique(left, return_counts=True)
    others, more = np.unique(right, return_counts=True)
    _, at, of = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    return int(np.minimum(counts[at], more[of]).sum())


def aligned_similarity(left: list[np.ndarray], right: list[np.ndarray],
                       least: float = SIMILARITY) -> np.ndarray:
    """Shared shingles, in order, as a share of all shingles of two texts; 0 if below ``least``."""
    total = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    limits = np.floor(total * (1 - least) / (1 + least) + 1e-9).astype(np.int64)
    # The texts can't share more shingles in order than in any order: most other pairs end here.
    apart = total - 2 * np.array([_shared(a, b) for a, b in zip(left, right)], np.int64)
    distance = limits + 1
    near = np.flatnonzero(apart <= limits)
    distance[near] = indel_distances([left[i] for i in near], [right[i] for i in near], limits[near])
    return np.where(distance > limits, 0, (total - distance) / np.maximum(total + distance, 1))


def _shingles(texts: pa.Array) -> list:
    words = Words(texts, ALPHANUMERIC)
    at = words.left()[:max(0, len(words) - SHINGLE + 1)] >= SHINGLE
    kept = window_hashes(words.hashes(), SHINGLE).astype(np.uint32)[at]
    ends = np.append(0, np.cumsum(np.maximum(words.counts - SHINGLE + 1, 0)))
    return [[kept[low:high].tobytes() for low, high in zip(ends[:-1], ends[1:])]]


def _shingles_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``(id, shingles)`` of the documents whose ids are the only column of ``ids``, stored.

    The ids are written first: Spark then knows their size and sends few of them to
    the texts instead of shuffling these.
    """
    wanted = docs.join(stored(ids.toDF("end").distinct(), "ids"), F.col("id") == F.col("end"), "left_semi")
    # An id that stands for several texts brings one of them.
    found = annotate(wanted, "text", {"shingles": T.BinaryType()}, _shingles).select("id", "shingles")
    return stored(found.groupBy("id").agg(F.max("shingles").alias("shingles")), "shingles")


def _verified(links: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The links whose documents align."""
    pairs = (links.join(shingles.toDF("a", "left"), "a")
             .join(shingles.toDF("b", "right"), "b").select("a", "b", "left", "right"))

    def align(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                texts = [[np.frombuffer(x.as_buffer(), np.uint32) for x in part.column(c)] for c in (2, 3)]
                yield part.select(["a", "b"]).filter(pa.array(aligned_similarity(*texts, similarity) > 0))

    return pairs.mapInArrow(align, links.select("a", "b").schema)


def _agreeing(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The links whose documents have enough sketches in common."""
    ours, theirs = texts.select(F.col("id").alias("a"), F.col("sketches").alias("x")), texts.select(
        F.col("id").alias("b"), F.col("sketches").alias("y"))
    same = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda same: same))
    return settled(links.join(ours, "a").join(theirs, "b").where(same >= LEAST_AGREEING).select("a", "b"))


def _keyed(texts: DataFrame, columns: list[str]) -> DataFrame:
    """A row per sketch, and one per two neighbouring sketches for the finer groups in large ones."""
    pairs = [F.xxhash64(F.lit(k), F.col("sketches")[k], F.col("sketches")[(k + 1) % SKETCHES])
             for k in range(SKETCHES)]
    return texts.select(*columns, F.explode(F.concat("sketches", F.array(*pairs))).alias("key"))


def _grouped(texts: DataFrame) -> DataFrame:
    """``(id, sketches, shared)`` of the texts that share a sketch with others, and how often they do."""
    some = texts.where(F.size("sketches") > 0)
    sizes = _keyed(some, []).groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = _keyed(some, ["id"]).join(sizes, "key").groupBy("id").agg(F.sum("n").alias("shared"))
    # The sketches are joined last: rows per sketch would each bring all of them.
    return settled(shared.join(some.groupBy("id").agg(F.first("sketches").alias("sketches")), "id")
                   .select("id", "sketches", "shared"))


def _links_to_centres(grouped: DataFrame) -> DataFrame:
    """Link every document to the centre of each group that shares one or two sketches with it."""
    # Of equally central documents the one with the least id.
    centres = (_keyed(grouped, ["id", "shared"]).groupBy("key")
               .agg(F.min(F.struct(-F.col("shared"), "id")).alias("centre"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("key", F.col("centre.id").alias("b")))
    return settled(_keyed(grouped, ["id"]).join(centres, "key").where("id <> b")
                   .select(F.col("id").alias("a"), "b").distinct())


def _members_apart(grouped: DataFrame, classes: DataFrame) -> DataFrame:
    """Documents that may agree with some of another class, a row for each block that compares them.

    ``k`` and ``value`` name a sketch that the documents of a block have in common.  Large groups
    are cut into parts; the block of ``part`` and ``other`` compares the documents of one with
    those of the other.
    """
    docs = (grouped.join(classes, F.col("id") == F.col("member"), "left")
            .select("id", F.coalesce("class", "id").alias("class"), "sketches"))
    rows = docs.select("id", "class", F.posexplode("sketches").alias("k", "value"))
    mixed = (rows.groupBy("k", "value").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"),
                                            F.max("class").alias("high")).where("low <> high"))
    # Who agrees with another class in enough sketches is in as many mixed groups.
    groups = (rows.drop("class").join(mixed.select("k", "value", "n"), ["k", "value"]).groupBy("id")
              .agg(F.collect_list(F.struct("k", "value", "n")).alias("groups"))
              .where(F.size("groups") >= LEAST_AGREEING))
    rows = groups.join(docs, "id").select("id", "class", "sketches", F.inline("groups"))
    parts = F.ceil(F.col("n") / BLOCK)
    rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), parts)).withColumn(
        "each", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return rows.select("k", "value", F.least("own", "each").alias("part"), F.greatest("own", "each").alias("other"),
                       "own", "id", "class", "sketches")


def _candidates(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places of the documents to compare: pairs of different classes that agree in enough sketches.

    A pair belongs to the group of the first sketch in which both agree, so one block has it.
    """
    k, value, part, other, own = (members[c].to_numpy() for c in (*BLOCK_KEY, "own"))
    names = members["class"].combine_chunks().dictionary_encode().indices.to_numpy()
    sketches = members["sketches"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    found = []
    for low in range(0, len(k), STRIP):
        now = slice(low, low + STRIP)
        pair = (np.arange(len(k))[now, None] < np.arange(len(k))) & (names[now, None] != names)
        for x in (k, value, part, other):
            pair &= x[now, None] == x
        pair &= (own[now, None] != own) | (part == other)
        a, b = np.nonzero(pair)
        same = sketches[a + low] == sketches[b]
        held = (same.sum(axis=1) >= LEAST_AGREEING) & (same.argmax(axis=1) == k[b])
        found.append((a[held] + low, b[held]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Some hundred rows at a time, or one large block; rows of a block follow each other."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        now = pa.Table.from_batches([batch])
        held = now if held is None else pa.concat_tables([held, now])
        keys = np.stack([held[c].to_numpy() for c in BLOCK_KEY])
        starts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
        low = 0
        while low < starts[-1]:     # the last block may go on in the next batch
            high = int(starts[max(np.searchsorted(starts, low + STRIP, side="right") - 1,
                                  np.searchsorted(starts, low) + 1)])
            yield held.slice(low, high - low)
            low = high
        held = held.slice(low)
    if held is not None:
        yield held


def _with_candidates(members: DataFrame) -> DataFrame:
    """The members that a block has something to compare with."""

    def keep(batches):
        for table in _whole_blocks(batches):
            yield from table.take(pa.array(np.unique(np.concatenate(_candidates(table))))).to_batches()

    return members.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY).mapInArrow(keep, members.schema)


def _shared_in_block(a: np.ndarray, b: np.ndarray, shingles: list[np.ndarray]) -> np.ndarray:
    """How many shingles the documents ``a[i]`` and ``b[i]`` of a block share, in any order."""
    doc = np.repeat(np.arange(len(shingles)), [len(x) for x in shingles])
    labelled = _labelled(np.concatenate(shingles).astype(np.uint64), doc)
    _, codes, counts = np.unique(labelled, return_inverse=True, return_counts=True)
    # Only shingles of several documents count; some thousand of them at a time.
    several = counts > 1
    doc, codes = doc[several[codes]], (np.cumsum(several) - 1)[codes[several[codes]]]
    order = np.argsort(codes, kind="stable")
    doc, codes = doc[order], codes[order]
    (left, row), (right, column) = (np.unique(x, return_inverse=True) for x in (a, b))
    shared = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(several.sum()), COLUMNS):
        now = slice(*np.searchsorted(codes, [low, low + COLUMNS]))
        has = np.zeros((len(shingles), int(codes[now][-1]) - low + 1), np.float32)
        has[doc[now], codes[now] - low] = 1
        shared += has[left] @ has[right].T
    return shared[row, column].astype(np.int64)


def _links_in_block(members: pa.Table, similarity: float) -> pa.Table:
    """Links that join all classes of a block which any of its pairs joins."""
    a, b = _candidates(members)
    shingles = [np.frombuffer(x.as_buffer(), np.uint32) for x in members["shingles"]]
    sizes = np.array([len(x) for x in shingles])
    shared, total = _shared_in_block(a, b, shingles), sizes[a] + sizes[b]
    # As in an alignment: shared shingles as a share of all those of both texts.
    near = np.flatnonzero(shared >= similarity * (total - shared) - 1e-6)
    near = near[np.argsort(-shared[near] / total[near], kind="stable")]
    a, b = a[near], b[near]
    ends = members["class"].combine_chunks().dictionary_encode().indices.to_numpy()[np.stack([a, b])]
    near, found = np.arange(len(a)), []
    while True:
        near = near[ends[0, near] != ends[1, near]]
        if not len(near):
            break
        # For each class the most similar pair left that would join it to another.
        now = np.unique(np.concatenate([np.unique(x, return_index=True)[1] for x in ends[:, near]]))
        held = aligned_similarity([shingles[i] for i in a[near[now]]], [shingles[i] for i in b[near[now]]],
                                  similarity) > 0
        for i in near[now[held]]:
            if ends[0, i] != ends[1, i]:
                found.append(i)
                ends[ends == ends[0, i]] = ends[1, i]
        near = np.delete(near, now)
    return pa.table([members["id"].take(pa.array(x[np.array(found, int)])) for x in (a, b)], names=["a", "b"])


def _links_apart(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links between the classes of ``members``, as far as any of their documents align."""
    kind = members.schema["id"].dataType
    return (_with_candidates(members).join(shingles, "id").groupBy(*BLOCK_KEY)
            .applyInArrow(lambda table: _links_in_block(table, similarity),
                          T.StructType([T.StructField("a", kind), T.StructField("b", kind)])))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id, n_words)``: one row per document and the least id of its class.

    Texts are compared by their words (digits, letters and non-ASCII
    characters, A-Z as a-z).  Equal word sequences always share a class.
    Texts of fewer than five words have no near copies but equal ones; texts
    without words, null ones included, are alone.  Rows with a null id get a
    null class, and rows that share an id are one document.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marks = settled(annotate(source, "text", {
        "c1": T.LongType(), "c2": T.LongType(), "n_words": T.LongType(),
        "sketches": T.ArrayType(T.LongType())}, _mark).drop("text"))
    texts = (marks.where("n_words > 0 and id is not null").groupBy("c1", "c2")
             .agg(F.min(F.struct("id", "sketches")).alias("first")).select("c1", "c2", "first.*"))
    texts = settled(texts)

    grouped = _grouped(texts)
    shingles = _shingles_of(grouped.select("id"), source)
    central = _verified(_agreeing(_links_to_centres(grouped), texts), shingles, similarity)
    joined = connected_components(central)
    others = _links_apart(_members_apart(grouped, joined.toDF("member", "class")), shingles, similarity)
    classes = connected_components(joined.union(others)).toDF("member", "class")
    of_text = (texts.select("c1", "c2", "id").join(classes, F.col("id") == F.col("member"), "left")
               .select("c1", "c2", F.coalesce("class", "id").alias("class_id")))
    return (marks.join(of_text, ["c1", "c2"], "left")
            .select(F.col("id").alias(doc_id),
                    F.when(F.col("n_words") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
                    "n_words"))
