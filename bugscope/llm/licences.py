"""Find documents and notices that are known licence texts, in spite of small differences in spelling.

Texts are brought to one canonical form: lower case, no punctuation, no
copyright lines, one spelling of words that licences write in several ways.
The digest of a whole text then joins it to the digests of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents
from bugscope.llm.licence_texts import LICENCE_DIGESTS, LICENCE_NOTICES, LICENCE_TEXTS

# Every known text holds one of these words, so a text without them needs no digest.
CUES = r"(?i)licen[cs]|permission|redistribution|public domain|warranty|(released|distributed)[^\p{L}\p{N}]+under"
# Spellings that count as the same, as (pattern, word) on lower-case text without punctuation.
SPELLINGS = [(r"\blicenc", "licens"), (r"\bv(?=\d)", "version "), (r"\bhttps?\b", "http"),
             (r"\bsub licens", "sublicens"), (r"\bnon commercial\b", "noncommercial"),
             (r"\bcopyright (holder|owner)s?\b", "copyright holder"), (r"\bper cent\b", "percent"),
             (r"\bthe above copyright notice\b", "above copyright notice"),
             (r"\b(51 franklin st(reet)?|59 temple place|675 mass ave) .{0,50}?\busa\b ?", "")]
_GAP = r"[^\p{L}\p{N}]+"
# Copyright statements that belong to a licence's own text; they may be wrapped anywhere.
BLANK_OWNERS = (r"(?i)\bcopyright (c )?(all rights reserved|((\d{4}|19xx|19yy|yyyy|year) )+"
                r"(free software foundation inc|name of author|name of copyright owner))\b( https? fsf org\b)?"
                ).replace(" ", _GAP)
# Lines that name an owner. A wrapped sentence of a licence may also start a line with "copyright" or "(c)".
OWNER_LINES = (r"(?im)^[\s*#/]*(copyright\b(?! (notices?|holders?|owners?|ownership|and|or|laws?|line|disclaimer|interest|"
               r"permission|on|licen[cs]es?|those|like|patent|also|treaty|statement|if|doctrines|are|"
               r"the (software|library))\b)|\(c\)(?! (you must|the licen[cs]es|under patent|representations)\b)|©|"
               r"all rights reserved)[^\n]*$").replace(" ", _GAP)


def canonical(text: Column) -> Column:
    """A licence text without the differences that don't matter."""
    no_owner = F.regexp_replace(F.regexp_replace(text, BLANK_OWNERS, " "), OWNER_LINES, " ")
    plain = F.lower(F.regexp_replace(no_owner, r"[^\p{L}\p{N}]+", " "))
    for pattern, word in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, word)
    return F.trim(plain)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` (SPDX identifier) and ``digest`` of every known text and notice."""
    known = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text"))
             for texts in (LICENCE_TEXTS, LICENCE_NOTICES) for name, text in texts]
    short = (spark.range(1).select(F.explode(F.array(*known)).alias("known")).select("known.*")
             .select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest")))
    long = [F.struct(F.lit(name).alias("licence"), F.lit(digest).alias("digest"))
            for name, digests in LICENCE_DIGESTS.items() for digest in digests]
    return short.union(spark.range(1).select(F.explode(F.array(*long)).alias("known")).select("known.*")).distinct()


def find_licences(docs: DataFrame) -> DataFrame:
    """Licences found: ``doc_id``, ``licence`` and ``whole_text``.

    A known text is found if it is the whole document (``whole_text`` true) or
    one whole line of it, such as a notice. A document with several licences
    has a row for each, one without any has none; a licence found both ways or
    several times in a document gives one row. Null and empty texts match
    nothing. Repeated document rows give repeated rows.
    """
    def digest(part: Column) -> Column:
        return F.sha2(canonical(part), 256)

    def found_as(part: Column, whole: bool) -> Column:
        return F.struct(part.alias("digest"), F.lit(whole).alias("whole_text"))

    lines = F.filter(F.split("text", r"\r?\n"), lambda line: line.rlike(CUES))
    # A digest found twice in a document counts once; the whole text comes first.
    others = F.array_except(F.transform(lines, digest), F.array(digest(F.col("text"))))
    units = F.concat(F.array(found_as(digest(F.col("text")), True)), F.transform(others, lambda d: found_as(d, False)))
    found = (docs.filter(F.col("text").rlike(CUES)).select("doc_id", F.explode(units).alias("found"))
             .select("doc_id", "found.*"))
    # The list of known licences is fixed, so it fits every executor.
    return found.join(F.broadcast(known_licences(docs.sparkSession)), "digest").select(
        "doc_id", "licence", "whole_text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return find_licences(read_documents(spark, data_dir))
