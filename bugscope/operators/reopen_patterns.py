"""Combinations of properties whose bugs are reopened more often than any part of them explains."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.functions.text import tokens
from bugscope.schema import APP_VERSION, DESCRIPTION, MODULE, SEVERITY, STATUS
from bugscope.workspace import scratch_table

KINDS = [MODULE, APP_VERSION, SEVERITY, "word"]
MIN_SUPPORT = 0.005


def reopen_patterns(bugs: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Frequent combinations of module, version, severity and a description's word, with their reopen share.

    A combination is kept if at least ``min_support`` of all rows have it and its
    share of reopened rows is above that of all its parts and of the whole table.
    A word in fewer rows can't be in a frequent combination, so rare words go
    first. What is left is counted once per full combination; all smaller ones
    are sums of these counts, not of bug rows.
    """
    rows = bugs.select(MODULE, APP_VERSION, SEVERITY, F.coalesce(F.col(STATUS) == "Reopened", F.lit(False)).alias("reopened"),
                       F.array_distinct(tokens(F.col(DESCRIPTION), [])).alias("words"))
    counts = [F.count("*").alias("bug_rows"), F.count_if("reopened").alias("reopened_rows")]
    least = min_support * rows.count() - 1e-9
    by_word = rows.select(*KINDS[:3], "reopened", F.explode("words").alias("word"))
    # There are at most (words per row / min_support) frequent words.
    frequent = by_word.groupBy("word").count().filter(F.col("count") >= least).select("word")
    full = by_word.join(F.broadcast(frequent), "word").groupBy(*KINDS).agg(*counts).unionByName(
        rows.groupBy(*KINDS[:3]).agg(*counts).withColumn("word", F.lit(None).cast("string")))

    # Each full combination counts for every choice of its values; its word always stays, as rows without it are there too.
    smaller = [F.when(_all_there(use), _part(use)) for use in _choices(3)]
    sums = [F.sum("bug_rows").alias("bug_rows"), F.sum("reopened_rows").alias("reopened_rows")]
    found = (full.select(F.explode(F.array_compact(F.array(*smaller))).alias("part"), "bug_rows", "reopened_rows")
             .groupBy("part").agg(*sums).filter(F.col("bug_rows") >= least)
             .withColumn("reopen_share", F.col("reopened_rows") / F.col("bug_rows")))
    found = scratch_table(found, "reopen-patterns")

    # The parts of a frequent combination are frequent, so their shares are all there.
    parts = F.array_except(F.array(*[_part(use) for use in _choices(4)]), F.array(_part([True] * 4)))
    known = found.select("part", F.col("reopen_share").alias("part_share"))
    explained = (found.select("part.*").select(_part([True] * 4).alias("whole"), F.explode(parts).alias("part"))
                 .join(known, "part").groupBy("whole").agg(F.max("part_share").alias("explained")))
    return (found.join(explained, F.col("part") == F.col("whole")).filter("reopen_share > explained")
            .select("part.*", "bug_rows", "reopened_rows", "reopen_share"))


def _choices(kinds: int) -> list[tuple[bool, ...]]:
    """Every way to keep or drop the first ``kinds`` kinds; later ones are kept."""
    return [(*use, *[True] * (len(KINDS) - kinds)) for use in product([True, False], repeat=kinds)]


def _part(use: Sequence[bool]) -> Column:
    """The combination of the values in ``use``; the others are null."""
    return F.struct(*[(F.col(kind) if used else F.lit(None).cast("string")).alias(kind)
                      for kind, used in zip(KINDS, use, strict=True)])


def _all_there(use: Sequence[bool]) -> Column:
    there = F.lit(True)
    for kind, used in zip(KINDS[:3], use, strict=False):
        there = there & F.col(kind).isNotNull() if used else there
    return there
