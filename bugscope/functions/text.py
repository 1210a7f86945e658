"""Tokens and terms of free text, computed with built-in array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
NO_WORD_PATTERN = r"[^\p{L}\p{N}_]+"

# Spark MLlib's default English stop words (StopWordsRemover, "english"), in
# the order Spark lists them. Every text job uses this list unless given one.
ENGLISH_STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his
    himself she her hers herself it its itself they them their theirs themselves what
    which who whom this that these those am is are was were be been being have has had
    having do does did doing a an the and but if or because as until while of at by for
    with about against between into through during before after above below to from up
    down in out on off over under again further then once here there when where why how
    all any both each few more most other some such no nor not only own same so than too
    very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd
    you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've
    you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't
    didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's
    how's let's ought that's there's what's when's where's who's why's would
""".split()


def tokens(text: Column, stop_words: list[str]) -> Column:
    """Lower-cased word tokens of ``text`` in order, stop words removed, repeats kept.

    A null text gives null; an empty text gives an empty array.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    if not stop_words:
        return words
    # A literal IN list is planned as a hash-set lookup (InSet).
    stop = sorted(set(stop_words))
    return F.filter(words, lambda w: ~w.isin(stop))


def terms(toks: Column) -> Column:
    """Unigrams followed by bigrams of adjacent tokens joined by one space.

    ``toks`` should be a column reference: the expression appears three times.
    """
    n = F.size(toks)
    bigrams = F.when(
        n >= 2,
        F.zip_with(F.slice(toks, 1, n - 1), F.slice(toks, 2, n - 1),
                   lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(toks, bigrams)
