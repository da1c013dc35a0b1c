"""From raw documents to shuffled training shards.

Each stage takes and returns the table of documents and works on all that the
one before it kept; ``run`` writes every stage to the shared folder and reads it
back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wafscope.llm import decontaminate, language_id, mixing, order_minhash, sharding
from wafscope.llm.shared import stored
from wafscope.session import fresh_work_path


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text speaks for no language more than for the others.

    Texts without a letter, empty and null ones included, go; very short ones stay.
    A document without a language gets the one found.
    """
    learnt = language_id.language_dictionaries(docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = language_id.identify_language(rows, learnt).where(~F.col("rejected"))
    return found.select("row.*", "lang_pred").withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    classes = order_minhash.near_duplicate_classes(docs)
    # Written first, for Spark then knows whether they are few enough to leave the documents in place.
    others = stored(classes.where("class_id <> doc_id").select("doc_id"), "near-copies")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote ten or more words in a row from the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = docs.select(F.struct("*").alias("row"), "text")
    return decontaminate.remove_contaminated(
        decontaminate.find_benchmark_text(rows, benchmark), ["row.*"])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that each source reaches its target weight."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs)).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write sixteen shuffled shards and return their records with ``shard`` and ``slot``."""
    return sharding.write_shards(docs, fresh_work_path(spark, "corpus"), 16)


STAGES = [
    ("language", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = fresh_work_path(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}-{name}")
        docs = spark.read.parquet(f"{path}/{number}-{name}")
    return docs
