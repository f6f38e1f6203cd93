"""Quality rules from how a public tokeniser cuts a text.

Ordinary prose of a language takes a typical number of letters per token, few single bytes and a varied set of
tokens. Shouted, garbled or listed text does not. Each language gets bands for these measures from all its distinct
texts: the median, and a multiple of the typical distance from it. Texts outside a band are rejected.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from turnstile.llm.shared import frozen

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
REMEMBERED = 300_000
#: Least width of a band: a share of the median, and for single bytes a share of the tokens.
LEAST_SHARE, LEAST_BYTES = 0.1, 0.02
MEASURES = ["letters_per_token", "byte_share", "token_entropy"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = StructType([*(StructField(c, LongType()) for c in COUNTS), *(StructField(m, DoubleType()) for m in MEASURES)])


@functools.cache
def pieces(path: str):
    """The model, which ids are single bytes, and the ids of words already seen."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    single = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return model, single, {}


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a three-word window which the text holds at least twice."""
    if len(codes) < 4:
        return 0
    base = int(codes.max()) + 1
    windows = (codes[:-2] * base + codes[1:-1]) * base + codes[2:] if base < 2_000_000 else pd.factorize(
        pd.MultiIndex.from_arrays([codes[:-2], codes[1:-1], codes[2:]]))[0]
    _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
    twice = counts[at] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift:len(codes) - 2 + shift] |= twice
    return int(covered.sum())


def measured(text: str | None, path: str) -> tuple:
    """The counts and measures of a text; a text without words measures 0 throughout."""
    model, single, known = pieces(path)
    text = text or ""
    words = text.encode().split()
    if not words:
        return (0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0.0, 0.0, 0.0)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    codes: dict[bytes, int] = {}
    order = np.array([codes.setdefault(w, len(codes)) for w in words], np.int64)
    if len(known) > REMEMBERED:
        known.clear()
    new = [w for w in codes if w not in known]
    if new:
        plain = [w.decode() for w in new]
        letters = [len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in plain]
        known.update(zip(new, zip((np.array(ids, np.int64) for ids in model.encode(plain, num_threads=1)), letters)))
    own, letters = zip(*[known[w] for w in codes])
    ids, uses = np.concatenate(own), np.bincount(order)
    weights = np.repeat(uses, [len(i) for i in own])
    total = int(weights.sum())
    chances = np.bincount(ids, weights)
    chances = chances[chances > 0] / max(total, 1)
    chars = len(text) - sum(map(text.count, SPACES))
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(order),
            float(uses @ np.array(letters)) / max(total, 1), float(weights[single[ids]].sum()) / max(total, 1), float(-(chances * np.log2(chances)).sum()))


def measures(path: str):
    """Column function: the struct of counts and measures of a text."""

    @F.pandas_udf(RESULT)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measured(t, path) for t in texts], columns=RESULT.names)

    return of


def judged(docs: DataFrame, vocabulary_file: str, width: float = 5.0, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """(doc_id, n_words, ..., base_failed, kept) for every row of ``docs``, with the measures behind the verdict.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` percent of them in repeated windows.
    The other texts are kept if letters per token and token entropy are no lower, and the share of single bytes no
    higher, than ``width`` typical distances (1.48 times the median distance) from the median of their language. Copies
    of a text count once for both, and a band is never narrower than ``LEAST_SHARE`` of the median (``LEAST_BYTES`` for
    single bytes), so that near-copies of one text cannot shut out the rest of the language.
    Texts without a language form a group of their own. A null text has no words and so fails.
    """
    rows = frozen(docs.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), measures(vocabulary_file)("text").alias("m"))
                  .select("doc_id", "lang", "text_hash", "m.*"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    fit = rows.where(~F.col("base_failed")).groupBy("lang", "text_hash").agg(*[F.first(m).alias(m) for m in MEASURES])
    middle = fit.groupBy(F.col("lang").alias("of")).agg(*[F.percentile_approx(m, 0.5, 10_000).alias(f"mid_{m}") for m in MEASURES])
    spread = fit.join(middle, fit["lang"].eqNullSafe(middle["of"])).groupBy("of").agg(
        *[F.first(f"mid_{m}").alias(f"mid_{m}") for m in MEASURES],
        *[(width * 1.4826 * F.percentile_approx(F.abs(F.col(m) - F.col(f"mid_{m}")), 0.5, 10_000)).alias(f"far_{m}") for m in MEASURES])
    low = [F.col(m) >= F.col(f"mid_{m}") - F.greatest(F.col(f"far_{m}"), LEAST_SHARE * F.col(f"mid_{m}")) for m in ("letters_per_token", "token_entropy")]
    high = F.col("byte_share") <= F.col("mid_byte_share") + F.greatest("far_byte_share", F.lit(LEAST_BYTES))
    kept = ~F.col("base_failed") & F.coalesce(low[0] & low[1] & high, F.lit(False))
    return rows.join(spread, rows["lang"].eqNullSafe(spread["of"]), "left").select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), *MEASURES)
