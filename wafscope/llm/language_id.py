"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a zstandard dictionary of raw sample text; every whole text is encoded
with each of them, and the language with the fewest bytes wins.  When the
runner-up needs hardly more bytes, the decision is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wafscope.llm.text import annotate

SAMPLE_TEXTS = 256      # labelled texts per language from which its dictionary is made
SAMPLE_CHARS = 512      # characters taken from each of them
BLOCK_BYTES = 4096      # a text is encoded in blocks, so that the dictionary counts throughout
MIN_MARGIN = 0.005      # share of the runner-up's bytes that the winner must save
SHORT_BYTES = 64        # shorter texts can't be told apart by whole bytes, and are not rejected for it
UNKNOWN = "und"
# Thorough matching of short strings: words and their parts are what languages share.
ENCODING = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 4, "search_log": 3,
            "hash_log": 17, "chain_log": 17, "window_log": 18}


def language_dictionaries(labelled: DataFrame, text: str = "text",
                          lang: str = "lang") -> dict[str, bytes]:
    """Raw dictionary content per language, from a bounded sample of labelled texts.

    At most ``SAMPLE_TEXTS`` different texts per language are taken, chosen by a hash
    of the text, and the middle ``SAMPLE_CHARS`` characters of each.  Rows without
    a text or a language are ignored.
    """
    rows = (labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
            .select(F.col(lang).alias("lang"), F.xxhash64(text).alias("h"),
                    F.expr(f"substring(`{text}`, greatest(1, (length(`{text}`) - {SAMPLE_CHARS})"
                           f" div 2), {SAMPLE_CHARS})").alias("part")).distinct())
    first = F.row_number().over(Window.partitionBy("lang").orderBy("h", "part"))
    sample = rows.withColumn("n", first).where(F.col("n") <= SAMPLE_TEXTS)
    found: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").collect():
        found.setdefault(row["lang"], []).append(row["part"])
    return {k: "\n".join(dict.fromkeys(v)).lower().encode() for k, v in found.items()}


def _encoder(content: bytes | None) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(**ENCODING)
    if content is None:
        return zstandard.ZstdCompressor(compression_params=settings)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _encoded_sizes(encoders: list, text: bytes) -> list[int]:
    blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    return [sum(len(e.compress(b)) for b in blocks) for e in encoders]


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                      min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every document.

    ``score`` grows with the share of bytes that the best dictionary saves
    against the second best.  A text that is null or has no letter is ``und``
    with score 0 and rejected, and so is every text when there is no dictionary.
    Between equal sizes the first language in alphabetical order wins, and the
    text is rejected unless it has fewer than ``SHORT_BYTES`` bytes.  A single language has no rival: it is compared with no
    dictionary for the score, and no text with a letter is rejected.
    """
    languages = sorted(dictionaries)
    shared = docs.sparkSession.sparkContext.broadcast([dictionaries[x] for x in languages])
    made: list = []

    def classify(texts: pa.Array) -> list:
        if not made:
            made.extend(_encoder(content) for content in shared.value)
            if len(made) == 1:
                made.append(_encoder(None))
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_pylist()
        best, scores, rejected = [], [], []
        for value, ok in zip(texts, lettered):
            if not ok or not made:
                best.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                continue
            content = value.as_py().lower().encode()
            sizes = _encoded_sizes(made, content)
            order = np.argsort(sizes[:len(languages)], kind="stable")
            second = sizes[order[1]] if len(languages) > 1 else max(sizes)
            margin = (second - sizes[order[0]]) / second
            best.append(languages[order[0]])
            scores.append(float(margin / (margin + min_margin)) if margin else 0.0)
            rejected.append(len(languages) > 1 and len(content) >= SHORT_BYTES and bool(margin < min_margin))
        return [best, scores, rejected]

    return annotate(docs, text, {"lang_pred": T.StringType(), "score": T.DoubleType(),
                                 "rejected": T.BooleanType()}, classify)
