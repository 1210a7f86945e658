"""Fingerprint documents so that the share of equal parts estimates their likeness.

Consistent weighted sampling: every part of a fingerprint is one word drawn
from the text, with chances in proportion to how often the words occur, by
randomness that depends on the word alone. Two texts draw the same word with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bugscope.llm.common import read_documents

SAMPLES = 64
HEX_DIGITS = 4  # of each sample
ROWS_PER_BLOCK = 5_000
MOST_BLOCKS = 100_000  # beyond so many, blocks grow
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _gamma_quantiles(count: int) -> np.ndarray:
    """Values of a gamma(2, 1) variable at evenly spaced probabilities."""
    grid = np.linspace(0, 40, 400_000)
    return np.interp((np.arange(count) + 0.5) / count, 1 - (1 + grid) * np.exp(-grid), grid)


GAMMA = _gamma_quantiles(1 << 16).astype(np.float32)
LOG_GAMMA = np.log(GAMMA)


def weighted_samples(text: str, samples: int = SAMPLES) -> str:
    """The fingerprint of a text, ``HEX_DIGITS`` digits per sample; all zeros if it has no words."""
    import xxhash

    counts = Counter(text.lower().split())
    if not counts:
        return "0" * (HEX_DIGITS * samples)
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in counts], np.uint64)
    weights = np.log(np.fromiter(counts.values(), np.float32, len(counts)))
    salts = np.arange(1, samples + 1, dtype=np.uint64) * _STEP
    best, drawn = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    for at in range(0, len(words), 512):  # small enough for the processor's cache
        h = words[at:at + 512, None] ^ salts
        h *= _MIX
        h ^= h >> np.uint64(31)
        h *= _STEP
        digits = h.view(np.uint16).reshape(len(h), samples, 4)
        r, beta = GAMMA[digits[..., 1]], digits[..., 2].astype(np.float32) / np.float32(65536)
        level = np.floor(weights[at:at + 512, None] / r + beta)
        # The logarithm of c / (y * exp(r)) with y = exp(r * (level - beta)); the smallest wins.
        rate = LOG_GAMMA[digits[..., 3]] - r * (level - beta + 1)
        row = rate.argmin(0)
        value = rate[row, np.arange(samples)]
        name = words[at:at + 512][row] + level[row, np.arange(samples)].astype(np.int64).astype(np.uint64) * _MIX
        drawn = np.where(value < best, name, drawn)
        best = np.minimum(best, value)
    drawn = drawn * _STEP
    return (drawn >> np.uint64(48)).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(weighted_samples)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints, 0 to 1."""
    def part(c: Column, i: Column) -> Column:
        return F.substring(c, i * HEX_DIGITS + 1, F.lit(HEX_DIGITS))

    return F.aggregate(F.sequence(F.lit(0), F.lit(samples - 1)), F.lit(0),
                       lambda n, i: n + (part(a, i) == part(b, i)).cast("int")) / float(samples)


def with_next(docs: DataFrame, order: str) -> DataFrame:
    """Give each row a ``block`` in which the next row in ``order``, a long, is also found.

    Rows are cut into blocks of neighbouring values; each block gets a copy of
    the next block's first row, marked ``guest``. The last block gets the first
    row of all. So the text moves through one shuffle. Where blocks start and what
    they start with are two sorted lists of at most ``MOST_BLOCKS`` numbers, in
    which every row looks up its place. Nulls come first.
    """
    value = F.coalesce(F.col(order), F.lit(-2**63))
    blocks = min(MOST_BLOCKS, max(1, docs.count() // ROWS_PER_BLOCK))
    steps = F.lit([i / blocks for i in range(1, blocks)] or [0.5])
    found = docs.agg(F.percentile_approx(value, steps, F.lit(20 * blocks))).first()[0] or []
    cuts = np.unique(np.array(found if blocks > 1 else [], np.int64))

    @F.pandas_udf("int")
    def block_of(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, values.to_numpy(), side="right"))

    rows = docs.select(block_of(value).alias("block"), value.alias("value")).groupBy("block").agg(
        F.min("value").alias("first")).orderBy("block").toPandas()
    firsts, hosts = rows["first"].to_numpy(np.int64), np.roll(rows["block"].to_numpy(np.int64), 1)

    @F.pandas_udf("array<int>")
    def places(values: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, values.to_numpy(), side="right")
        at = np.searchsorted(firsts, values.to_numpy()).clip(max=len(firsts) - 1)
        starts = firsts[at] == values.to_numpy()
        return pd.Series([[a, b] if c else [a] for a, b, c in zip(own, hosts[at], starts, strict=True)], dtype=object)

    return docs.select("*", F.posexplode(places(value)).alias("guest", "block")).withColumn("guest", F.col("guest") > 0)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the same text half replaced by its successor's start, and compare.

    Of each text with n characters, the last floor(n / 2) are replaced by as
    many of the next document's first, or all if it has fewer; documents follow
    each other by ``doc_id``, the first comes after the last. A null text
    counts as empty; empty texts have equal fingerprints. Rows with equal ids
    follow each other in any order. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    follows = Window.partitionBy("block").orderBy("guest", F.asc_nulls_first("doc_id"), "n_chars")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    paired = (with_next(texts, "doc_id").withColumn("n_chars", F.length("text"))
              .withColumn("next_text", F.lead("text").over(follows))
              .withColumn("edited", F.when(~F.col("guest"), F.concat(
                  F.substring("text", F.lit(1), F.col("n_chars") - half),
                  F.substring("next_text", F.lit(1), half))).otherwise(""))
              .withColumn("edited_sha256", F.sha2("edited", 256))
              .withColumn("fingerprint", fingerprint("text"))
              .withColumn("edited_fingerprint", fingerprint("edited"))
              .drop("text", "next_text", "edited"))
    return (paired.withColumn("next_fingerprint", F.lead("fingerprint").over(follows)).filter(~F.col("guest"))
            .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", "fingerprint",
                    "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return fingerprint_documents(read_documents(spark, data_dir))
