"""Predict several kinds of toxicity with a chain of linear models.

Labels only say whether a document is toxic. Its kinds are learned: terms that
mark toxic documents are grouped by how often they come together, and a document
is of every kind whose terms it has.

Kinds often come together, so they are predicted one after another, and
each model also sees the probabilities of the kinds before it. For
training, these come from models that did not learn from the row in question
(out-of-fold), so that later models meet them as they will be on new text.

The models are small and learn from a bounded sample, so they are fitted at
once in memory. Choosing their terms and scoring documents is distributed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents
from bugscope.sources.catalog import read_table
from bugscope.workspace import scratch_table

FOLDS = 3
VOCABULARY = 1_000      # terms that tell toxic from other documents best
LEAST_DOCUMENTS = 4     # in which a term occurs
TRAINING_ROWS = 12_000  # labelled documents the models learn from, at most
REJECT_FROM = 0.5

KINDS = 2
MARKERS = 60            # terms that tell the kinds apart, at most

WORD = re.compile(r"[^\W_]+")


def terms(text: str | None) -> set[str]:
    """The distinct words of a text, and their first four letters, which inflected forms share."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:4] + "-" for w in words}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, used: np.ndarray, steps: int = 150,
               penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on the ``used`` rows by accelerated gradient descent."""
    count = max(int(used.sum()), 1)
    share = (used / count).astype(np.float32)  # of one type with x, which would be copied otherwise
    # The loss bends at most by a quarter of the largest eigenvalue, found by power iteration.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        v = (x @ v) @ x
        v /= np.linalg.norm(v)
    rate = 1 / (0.3 * float(np.linalg.norm(x @ v))**2 / count + penalty)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        gradient = ((sigmoid(x @ ahead) - y) * share) @ x + penalty * ahead
        before, weights = weights, (ahead - rate * gradient).astype(np.float32)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights


def kinds_of(marked: np.ndarray, kinds: int, rounds: int = 10) -> np.ndarray:
    """Group terms that come together (columns of 0 and 1 per document), and say which groups each document has.

    Groups start from the most frequent term and those least like the ones before, and move to their terms' means.
    """
    terms = marked.T / np.maximum(np.linalg.norm(marked, axis=0), 1)[:, None]
    if not len(terms):
        return np.zeros((len(marked), kinds), np.float32)
    centres = terms[[marked.sum(0).argmax()]]
    while len(centres) < kinds:
        centres = np.vstack([centres, terms[(terms @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        group = (terms @ centres.T).argmax(1)
        means = np.stack([terms[group == k].sum(0) if (group == k).any() else centres[k] for k in range(kinds)])
        centres = means / np.maximum(np.linalg.norm(means, axis=1), 1e-9)[:, None]
    return np.stack([marked[:, group == k].any(1) for k in range(kinds)], 1).astype(np.float32)


@dataclass
class ToxicityChain:
    """``weights[k]`` has a weight per term, per category (0 from the k-th on), and the intercept."""

    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, text: str | None) -> list[float]:
        known = [self.vocabulary[t] for t in terms(text) if t in self.vocabulary]
        size, found = len(self.vocabulary), []
        for w in self.weights:
            earlier = sum(a * b for a, b in zip(w[size:], found, strict=False))
            found.append(float(sigmoid(w[known].sum() + earlier + w[-1])))
        return found

    def score(self, text: str) -> Column:
        """A struct with ``p_<category>``, 0 to 1, for each category. Null texts count as empty."""
        names = [f"p_{c}" for c in self.categories]

        @F.pandas_udf(", ".join(f"{n} double" for n in names))
        def predict(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.probabilities(t) for t in texts], columns=names, dtype=float)

        return predict(text)


def train_chain(labelled: DataFrame, kinds: int = KINDS, folds: int = FOLDS) -> ToxicityChain | None:
    """Fit a chain for ``kinds`` kinds and toxicity as a whole on a bounded table with ``text`` and ``toxic`` (0 or 1).

    The terms are those whose share of documents differs most, in standard
    errors, between toxic documents and all. Rows without a label are left
    out. Equal texts share a fold. None if no row is left.
    """
    found = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(terms(t))), "array<string>")
    rows = scratch_table(labelled.dropna(subset=["toxic"]).select(
        found("text").alias("terms"), "toxic",
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(folds)).alias("fold")), "toxicity")
    total, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not total:
        return None
    seen, with_mark = F.count("*"), F.sum("toxic")
    share = seen / F.lit(float(total))
    gap = F.abs(with_mark - share * toxic) / F.sqrt(share * (1 - share) * max(toxic, 1) + 1e-9)
    chosen = (rows.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
              .agg(seen.alias("seen"), gap.alias("gap"), (with_mark / seen).alias("toxic_share"))
              .filter(F.col("seen") >= LEAST_DOCUMENTS).orderBy(F.desc("gap"), "term").limit(VOCABULARY).collect())
    vocabulary = {r["term"]: i for i, r in enumerate(chosen)}
    known = F.pandas_udf(lambda lists: lists.map(lambda ts: [vocabulary[t] for t in ts if t in vocabulary]),
                         "array<int>")
    sample = rows.select(known("terms").alias("known"), "toxic", "fold").toPandas()
    # A column per term and category, and ones for the intercept; a category's fills up once it is predicted.
    size, categories = len(vocabulary), [*(f"kind_{k + 1}" for k in range(kinds)), "toxic"]
    x = np.zeros((len(sample), size + len(categories) + 1), np.float32)
    x[:, -1] = 1
    for row, places in zip(x, sample["known"], strict=True):
        row[places] = 1
    fold, is_toxic = sample["fold"].to_numpy(), sample["toxic"].to_numpy(np.float32)
    markers = [i for i, r in enumerate(chosen) if r["toxic_share"] > 0.5][:MARKERS]
    targets = np.column_stack([kinds_of(x[:, markers], kinds) * is_toxic[:, None], is_toxic])
    weights = []
    for place, y in enumerate(targets.T, start=size):
        weights.append(fit_linear(x, y, np.ones(len(y), bool)))
        held_out = np.zeros(len(y), np.float32)
        for own in range(folds) if place < size + kinds else ():
            others = fit_linear(x, y, fold != own)
            held_out[fold == own] = sigmoid(x @ others)[fold == own]
        x[:, place] = held_out
    return ToxicityChain(categories, vocabulary, weights)


def corpus_chain(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityChain | None:
    """A chain learned from labelled documents.

    At most ``most`` labelled documents are used, chosen by a hash of their id.
    None if no document is labelled.
    """
    chosen = labels.select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").filter("text is not null").join(
        F.broadcast(chosen), "doc_id")  # bounded by ``most``
    return train_chain(rows)


def score_documents(docs: DataFrame, chain: ToxicityChain | None) -> DataFrame:
    """Documents with a struct column ``toxicity``: ``p_kind_1``, ``p_kind_2``, ``p_toxic`` and ``rejected``.

    Without a chain, because nothing is labelled, all probabilities are 0.
    Every row is scored over its whole text; repeated rows stay. Other columns
    stay as they are, but for one called ``toxicity``, which is replaced.
    """
    names = [f"p_kind_{k + 1}" for k in range(KINDS)] + ["p_toxic"]
    found = chain.score("text") if chain else F.struct(*[F.lit(0.0).alias(n) for n in names])
    return docs.withColumn("toxicity", found).withColumn(
        "toxicity", F.col("toxicity").withField("rejected", F.col("toxicity.p_toxic") >= REJECT_FROM))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by kind, and whether it should be left out of training data."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_documents(docs, corpus_chain(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", "toxicity.*")
