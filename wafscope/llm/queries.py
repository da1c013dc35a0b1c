"""The operators applied to a folder of tables, each a function of ``(spark, folder)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id,
url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic)
as Parquet tables.  The results carry ids, counts and digests of the texts that
the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope.llm import (decontaminate, exact_dedup, language_id, mixing, order_minhash,
                          periodic_runs, quality_rules, sharding, site_quality, substring_dedup, token_alignment,
                          warc)
from wafscope.llm.shared import stored
from wafscope.session import fresh_work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int):
    """Remainder of a document's checksum, which tells training from held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", _remainder(3) == 1)
    learnt = language_id.language_dictionaries(docs.where(~F.col("held_out")))
    return (language_id.identify_language(docs.select("doc_id", "text", "held_out"), learnt)
            .select("doc_id", "held_out", "lang_pred", "score", "rejected"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digest of every document after removing passages that stand earlier."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (substring_dedup.remove_repeated_passages(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document quote the benchmark, and which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_text(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    ledger = quality_rules.rule_ledger(table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"),
                         quality_rules.passes().alias("kept"), "failed")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that large sources don't crowd out small ones, in random order."""
    docs = table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.repetition_rates(docs))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, named by the least id in it."""
    return order_minhash.near_duplicate_classes(table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in sixteen shuffled shards, and its shard among seventeen."""
    written = sharding.write_shards(table(spark, folder, "documents"), fresh_work_path(spark, "shards"), 16)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of("doc_id", 17).alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size, digest and kind of record of every page, read back from written archives."""
    path = fresh_work_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select(
        warc.key_of("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", warc.key_of("refers_to").try_cast("long").alias("refers_to"), "target_uri")


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, its source and the source's part in its language.

    Good documents are those labelled as of quality and not toxic.
    """
    return site_quality.score_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels"), F.col("source"), F.col("lang"),
        (F.col("quality") == 1) & (F.col("toxic") == 0))


def periodic_runs_of(docs: DataFrame) -> DataFrame:
    """Runs in every text: their number, the one with most periods, and digests of all and of what is kept."""
    found = periodic_runs.mark_runs(docs.select("doc_id", "text"))
    # Most periods first, compared as fractions; ties keep the order of start and period.
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its exact copies, letter case aside."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a word-piece vocabulary stand for each other in every document.

    ``tokenizers`` is the folder of the two files, by default that named by ``TOKENIZER_DIR``.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(
        docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "links",
                                    digest.alias("groups_sha256")), "aligned")
    return token_alignment.agree_on_links(aligned, token_alignment.link_counts(aligned))
