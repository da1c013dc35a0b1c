"""Protection modules and their rules: status, active rules, rule lists.

Module and rule exports are configuration, far smaller than the events, and
never joined to them.  Joins between the two are left to Spark's size-based
strategy (it broadcasts a side whose measured size is under the threshold).
Keys match after every ``-`` becomes ``_``; when a module is listed more than
once, its row with the largest ``line_no`` decides the flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wafscope.functions import mode_label, normalise_key, strict_flag


def typed_protectors(protectors: DataFrame) -> DataFrame:
    """Module rows with normalised key and strict flag; repeated modules kept."""
    return protectors.select(
        "line_no",
        normalise_key("nickname").alias("nickname"),
        "name",
        strict_flag("enabled").alias("enabled"))


def typed_rules(rules: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Rule rows with normalised module key, strict flag and mode label."""
    return rules.select(
        "line_no",
        normalise_key("protector").alias("protector"),
        "name",
        strict_flag("enabled").alias("enabled"),
        "mode",
        mode_label("mode", labels).alias("mode_label"))


def protector_status(protectors: DataFrame) -> DataFrame:
    """One row per normalised module key: the flag of its last row."""
    return (typed_protectors(protectors)
            .groupBy("nickname")
            .agg(F.max_by("enabled", "line_no").alias("enabled")))


def enabled_protectors(protectors: DataFrame) -> DataFrame:
    """Module rows switched on, before any de-duplication."""
    return (typed_protectors(protectors).where("enabled")
            .select("line_no", "nickname", "name"))


def enabled_rules(rules: DataFrame) -> DataFrame:
    """Rule rows switched on, whatever their mode or module."""
    return (rules.where(strict_flag("enabled"))
            .select("line_no", normalise_key("protector").alias("protector"), "name", "mode"))


def active_rules(protectors: DataFrame, rules: DataFrame,
                 labels: dict[str, str] | None = None) -> DataFrame:
    """Enabled rules of enabled modules, with mode labels; repeated rules kept."""
    on = protector_status(protectors).where("enabled").select("nickname")
    listed = typed_rules(rules, labels).where("enabled")
    return (listed.join(on, listed["protector"] == on["nickname"], "left_semi")
            .select("line_no", F.col("protector").alias("nickname"), "name", "mode",
                    "mode_label"))


def protector_rules(protectors: DataFrame, rules: DataFrame,
                    labels: dict[str, str] | None = None) -> DataFrame:
    """Every module with its flag and, when on, its active rules in export order.

    ``rules`` is null for a module that is off, ``[]`` for one that is on with
    no active rule.  A module's list is bounded by its configured rules.
    """
    status = protector_status(protectors)
    element = F.struct("line_no", "name", "mode", "mode_label")
    lists = (active_rules(protectors, rules, labels)
             .groupBy("nickname")
             .agg(F.sort_array(F.collect_list(element)).alias("_rules")))
    empty = F.array().cast("array<struct<line_no:bigint,name:string,mode:string,"
                           "mode_label:string>>")
    return (status.join(lists, "nickname", "left")
            .select("nickname", "enabled",
                    F.when(F.col("enabled"), F.coalesce(F.col("_rules"), empty))
                    .alias("rules")))


def protector_context_keys(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """The report's per-module entries: ``<key>_enabled`` always, ``<key>_rules`` when on."""
    status = protector_status(protectors)
    counts = (rules.where(strict_flag("enabled"))
              .groupBy(normalise_key("protector").alias("nickname"))
              .agg(F.count(F.lit(1)).alias("_n")))
    flags = status.select(F.concat("nickname", F.lit("_enabled")).alias("context_key"),
                          "nickname", F.lit("enabled").alias("kind"),
                          F.lit(None).cast("bigint").alias("num_rules"))
    lists = (status.where("enabled").join(counts, "nickname", "left")
             .select(F.concat("nickname", F.lit("_rules")).alias("context_key"),
                     "nickname", F.lit("rules").alias("kind"),
                     F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("num_rules")))
    return flags.unionByName(lists)


def protector_key_normalise(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw and normalised join keys of both exports."""
    return (protectors.select(F.lit("protectors").alias("source"), "line_no",
                              F.col("nickname").alias("raw_key"))
            .unionByName(rules.select(F.lit("protector_rules").alias("source"), "line_no",
                                      F.col("protector").alias("raw_key")))
            .withColumn("norm_key", normalise_key("raw_key")))


def orphan_rules(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules whose normalised module key has no protector row, on or off."""
    known = protectors.select(normalise_key("nickname").alias("_key"))
    keyed = rules.withColumn("_key", normalise_key("protector"))
    return (keyed.join(known, "_key", "left_anti")
            .select("line_no", "protector", "name", strict_flag("enabled").alias("enabled")))


def duplicate_protector_keys(protectors: DataFrame) -> DataFrame:
    """Modules listed more than once, with the flag their last row sets."""
    return (typed_protectors(protectors)
            .groupBy("nickname")
            .agg(F.count(F.lit(1)).alias("num_rows"),
                 F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"),
                 F.max_by("enabled", "line_no").alias("enabled"))
            .where(F.col("num_rows") >= 2))


def enabled_flag_parse(protectors: DataFrame, rules: DataFrame) -> DataFrame:
    """How each flag text found in either export is read, with its row count."""
    texts = protectors.select("enabled").unionByName(rules.select("enabled"))
    return (texts.groupBy(F.col("enabled").alias("flag_text"))
            .agg(F.count(F.lit(1)).alias("num_rows"))
            .select("flag_text", strict_flag("flag_text").alias("enabled"), "num_rows"))


def rule_mode_labels(rules: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Every mode text in the rule export with its label and number of rules."""
    return (rules.groupBy("mode").agg(F.count(F.lit(1)).alias("num_rules"))
            .select("mode", mode_label("mode", labels).alias("mode_label"), "num_rules"))
