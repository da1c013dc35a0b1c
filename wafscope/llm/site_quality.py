"""Document quality from text, host and path by hierarchical empirical Bayes.

Labelled documents teach which words and which shapes of text speak for or
against a document.  Their labels also give each host, and each path of a
host, a share of good documents.  A path with few labels borrows from its
host, and a host with few labels from all; how much follows from how far
hosts really differ.  A document's score joins the evidence of its text with
the share of its path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.llm.text import ALPHANUMERIC, SPACED, Words, annotate, mix, pieces

SAMPLE = 20_000      # labelled texts, about, from which the evidence of words is learnt
LEAST_SIGNIFICANCE = 7.0   # standard errors by which a word must differ between good and bad
_STEPS = 5           # a shape, such as the share of upper-case words, in this many steps


def _shape_features(texts: pa.Array) -> np.ndarray:
    """Per document, features that tell how its words look."""
    words = Words(texts, SPACED)
    counts = np.maximum(words.counts, 1)
    doc = words.documents()
    hashes = words.hashes()
    inner = np.append(0, np.cumsum(np.isin(words.data, np.frombuffer(b"#*$%&|<>", np.uint8))))
    upper = np.append(0, np.cumsum((words.data >= 65) & (words.data <= 90)))
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1]))[:len(hashes)]
    distinct = doc[np.unique(mix(hashes + mix(doc.astype(np.uint64))), return_index=True)[1]]
    shares = [np.bincount(doc, x, len(counts)) / counts for x in (
        inner[words.ends] > inner[words.starts], upper[words.ends] - upper[words.starts] > 1, again)]
    shares.append(np.bincount(distinct, minlength=len(counts)) / counts)
    steps = [np.ceil(np.minimum(s, 1) * _STEPS).astype(np.uint64) for s in shares]
    steps.append(np.minimum(words.counts // 5, _STEPS).astype(np.uint64))
    return np.stack([mix(s, 100 + k) for k, s in enumerate(steps)], axis=1)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(document, feature)`` pairs of a piece: its words and shapes."""
    words = Words(texts, ALPHANUMERIC)
    shapes = _shape_features(texts)
    doc = np.append(words.documents(), np.repeat(np.arange(len(texts)), shapes.shape[1]))
    feature = np.append(words.hashes(), shapes.ravel())
    order = np.lexsort((feature, doc))
    doc, feature = doc[order], feature[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (feature[1:] != feature[:-1]))[:len(doc)]
    return doc[new], feature[new]


def text_evidence(labelled: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Features that tell good from bad texts, with the log-odds each adds.

    ``labelled`` has the columns ``id``, ``text`` and ``good`` (0 or 1).  About
    ``sample`` of its rows are used, chosen by a hash of the id; of equal texts
    one, for copies would make their words look significant.
    """
    rows = labelled.count()
    share = min(1.0, sample / max(rows, 1))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).dropDuplicates(["text"])

    def count(batches):
        for piece in pieces(batches, "text"):
            doc, feature = _features(piece.column("text"))
            good = piece.column("good").to_numpy(zero_copy_only=False).astype(np.int64)
            found, at = np.unique(feature, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(found.view(np.int64)),
                "good": pa.array(np.bincount(at, good[doc], len(found)).astype(np.int64)),
                "bad": pa.array(np.bincount(at, 1 - good[doc], len(found)).astype(np.int64))})

    totals = chosen.agg(F.sum("good"), F.sum(1 - F.col("good"))).first()
    n_good, n_bad = (float(x or 0) + 1 for x in totals)
    good, bad = (F.col("good") + 0.5) / n_good, (F.col("bad") + 0.5) / n_bad
    share_good, texts = n_good / (n_good + n_bad), F.col("good") + F.col("bad")
    surplus = F.abs(F.col("good") - share_good * texts)
    error = F.sqrt(texts * share_good * (1 - share_good))
    learnt = (chosen.select("text", "good").mapInArrow(count, "feature long, good long, bad long")
              .groupBy("feature").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
              .select("feature", F.log(good / bad).alias("odds"),
                      (surplus > LEAST_SIGNIFICANCE * error).alias("significant")))
    found = learnt.where("significant").select("feature", "odds").collect()
    features = np.array([r["feature"] for r in found], np.int64).view(np.uint64)
    order = np.argsort(features)
    return features[order], np.array([r["odds"] for r in found], float)[order]


def _strength(sites: DataFrame, mean: float) -> float:
    """How many labels the prior is worth, from how far the sites' shares lie apart."""
    share = F.col("good") / F.col("n")
    a = sites.agg(F.sum(F.col("n") * (share - mean) ** 2).alias("spread"), F.count("n").alias("k"),
                  F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n").cast("double")).alias("squares")).first()
    if not a["n"] or a["k"] < 2:
        return 10.0
    noise = mean * (1 - mean)
    between = (a["spread"] - (a["k"] - 1) * noise) / max(a["n"] - a["squares"] / a["n"], 1.0)
    return float(np.clip(noise / max(between, 1e-9) - 1, 1.0, 1000.0))


def site_shares(labelled: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Shares of good documents per path and per host, and over all, each shrunk to the next.

    ``labelled`` has the columns ``host``, ``path`` and ``good``.
    """
    paths = labelled.groupBy("host", "path").agg(F.sum("good").alias("good"), F.count("good").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    mean = ((total["good"] or 0) + 1.0) / ((total["n"] or 0) + 2.0)
    by_host, by_path = _strength(hosts, mean), _strength(paths, mean)
    hosts = hosts.select(F.col("host").alias("__host"),
                         ((F.col("good") + by_host * mean) / (F.col("n") + by_host)).alias("__host_share"))
    shares = paths.join(hosts, F.col("host").eqNullSafe(F.col("__host"))).select(
        F.col("host").alias("__of"), F.col("path").alias("__path"),
        ((F.col("good") + by_path * F.col("__host_share")) / (F.col("n") + by_path)).alias("__path_share"))
    return shares, hosts, mean


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, good: Column,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, evidence, site_share, score, kept)`` for every document.

    ``labels`` has the id column, and ``good`` says from its other columns
    whether a document is good; rows where that is null are ignored.  ``host``
    and ``path`` are expressions over ``docs``; null is a host or path of its
    own.  A document is kept from a score of one half.  Null texts are empty.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), host.cast("string").alias("host"),
                       path.cast("string").alias("path"))
    known = (labels.select(F.col(doc_id).alias("__id"), good.cast("int").alias("good"))
             .where("good is not null").groupBy("__id").agg(F.min("good").alias("good")))
    labelled = rows.join(known, F.col("id") == F.col("__id")).drop("__id")
    shared = docs.sparkSession.sparkContext.broadcast(text_evidence(labelled.select("id", "text", "good")))
    shares, hosts, mean = site_shares(labelled.select("host", "path", "good"))

    def weigh(texts: pa.Array) -> list:
        features, odds = shared.value
        doc, feature = _features(texts)
        if not len(features):
            return [np.zeros(len(texts))]
        near = np.minimum(np.searchsorted(features, feature), len(features) - 1)
        odd = np.where(features[near] == feature, odds[near], 0)
        # The usual words of good texts all say the same, so only the strongest counts in favour.
        favour = np.zeros(len(texts))
        np.maximum.at(favour, doc, odd)
        return [favour + np.bincount(doc, np.minimum(odd, 0), len(texts))]

    weighed = annotate(rows, "text", {"evidence": T.DoubleType()}, weigh).drop("text")
    share = F.coalesce("__path_share", "__host_share", F.lit(mean))
    score = 1 / (1 + F.exp(-(F.col("evidence") + F.log(share / (1 - share)))))
    return (weighed
            .join(shares, F.col("host").eqNullSafe(F.col("__of")) & F.col("path").eqNullSafe(F.col("__path")), "left")
            .join(hosts, F.col("host").eqNullSafe(F.col("__host")), "left")
            .select(F.col("id").alias(doc_id), "evidence", share.alias("site_share"), score.alias("score"),
                    (score >= 0.5).alias("kept")))
