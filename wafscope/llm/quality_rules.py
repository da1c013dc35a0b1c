"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so choosing other rules later, or asking what a
rule alone removes, reads small numbers instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_stutter", "n_upper", "n_letters")

# Bit position, name and failing condition of each rule.  Bits are never reused.
RULES: tuple[tuple[int, str, str], ...] = (
    (0, "too_few_words", "n_words < 20"),
    (1, "repeated_words", "100 * n_repeat_words > 30 * n_words"),
    (2, "symbols", "10 * n_symbols > n_words"),
    (3, "duplicate_lines", "10 * n_dup_lines > 6 * n_lines"),
    (4, "word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    (5, "upper_case", "10 * n_upper > 3 * n_letters"),
    (6, "few_letters", "2 * n_letters < word_chars"),
    (7, "stutter", "10 * n_stutter > 3 * n_words"),
)
BASE = ("too_few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "symbols", "duplicate_lines", "word_length"),
    "v2": (*BASE, "symbols", "duplicate_lines", "word_length", "upper_case", "few_letters", "stutter"),
}
CURRENT = "v2"


def _repeat_words(starts: Column) -> Column:
    """Words covered by windows at the given ascending starts."""
    spans = F.transform(starts, lambda s, i: F.least(
        F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW))))
    return F.aggregate(spans, F.lit(0), lambda total, n: total + n)


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, measures..., failed)``: ``failed`` has the bit of every failed rule.

    Words are runs of characters other than white space; a null text is empty.
    ``n_repeat_words`` counts the words in windows of ``REPEAT_WINDOW`` words
    that occur more than once in the text, ``n_stutter`` those equal to the
    word before them.
    """
    # Each step is a projection of its own, so that no array is computed twice.
    words = docs.select(F.col(doc_id).alias("__id"), F.coalesce(F.col(text), F.lit("")).alias("__t")).select(
        "__id", "__t", F.filter(F.split("__t", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("__w"),
        F.filter(F.split("__t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"))
    size = F.size("__w")
    hashed = words.select(
        "__id", size.alias("n_words"), F.array_join("__w", "").alias("__chars"),
        F.size(F.filter("__w", lambda w, i: w == F.get("__w", i - 1))).alias("n_stutter"),
        F.regexp_count("__t", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.size("__lines").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).alias("n_dup_lines"),
        F.when(size >= REPEAT_WINDOW, F.transform(
            F.sequence(F.lit(1), size - (REPEAT_WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("__w", i, REPEAT_WINDOW)))).alias("__h"))
    sorted_windows = hashed.withColumn("__s", F.when(
        F.size(F.array_distinct("__h")) < F.size("__h"),
        F.sort_array(F.transform("__h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    s = F.col("__s")
    repeated = F.filter(s, lambda w, i: (F.get(s, i - 1)["h"] == w["h"]) | (F.get(s, i + 1)["h"] == w["h"]))
    starts = sorted_windows.withColumn("__r", F.sort_array(F.transform(repeated, lambda w: w["i"])))
    measured = starts.select(
        "__id", F.col("n_words").cast("long"), F.char_length("__chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"), F.col("n_lines").cast("long"),
        F.col("n_dup_lines").cast("long"),
        F.coalesce(_repeat_words(F.col("__r")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.col("n_stutter").cast("long"),
        F.regexp_count("__chars", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count("__chars", F.lit(r"\p{L}")).cast("long").alias("n_letters"))
    failed = F.lit(0).cast("long")
    for bit, _, condition in RULES:
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0).cast("long"))
    return measured.select(F.col("__id").alias(doc_id), *MEASURES, failed.alias("failed"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules; a name that is no rule is an error."""
    bits = {name: 1 << bit for bit, name, _ in RULES}
    return sum(bits[name] for name in set(rules))


def passes(policy: str = CURRENT, failed: str = "failed") -> Column:
    """True where no rule of the policy failed."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """``(rule, n_failed, n_only)`` for each rule of a policy, from the bits alone.

    ``n_only`` documents fail no other rule of the policy: they would be kept
    without this one.  All zero for an empty ledger.
    """
    names = POLICIES[policy]
    bits = F.col("failed").bitwiseAND(F.lit(mask(names)).cast("long"))
    counted = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n")).agg(*[
        F.struct(F.lit(name).alias("rule"),
                 F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(mask((name,))).cast("long")) != 0,
                                         F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == mask((name,)), F.col("n"))), F.lit(0))
                 .alias("n_only")).alias(name) for name in names])
    return counted.select(F.inline(F.array(*[F.col(name) for name in names])))
