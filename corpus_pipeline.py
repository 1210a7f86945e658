"""From raw documents to packed training sequences.

Toxic documents go, one of each group of near copies stays, text that occurs
in several places goes, sources are mixed to their weights, and what is left is
packed into sequences of tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents
from bugscope.llm.mixing import mixed_corpus
from bugscope.llm.packing import pack_documents
from bugscope.llm.simhash import keep_one_per_group
from bugscope.llm.suffix_dedup import remove_repeats
from bugscope.llm.toxicity import corpus_chain, score_documents
from bugscope.sources.catalog import read_table
from bugscope.workspace import scratch_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, trained on the labelled ones, accept."""
    chain = corpus_chain(docs, read_table(spark, sf_dir, "labels"))
    return score_documents(docs, chain).filter("not toxicity.rejected").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return keep_one_per_group(docs)


def without_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere. Characters cut in half at an edge go too."""
    left = remove_repeats(docs, carried=["lang", "source"], whole_characters=True)
    return (left.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("long"))
            .select("doc_id", "text", "lang", "source", "n_chars"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixed_corpus(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the training set, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("repeated text", without_repeated_text),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored before the next stage reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
