"""Tokenisation and n-gram expressions over string columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode word characters (letters of any script, digits, connectors).
WORD_PATTERN = r"(?U)\w+"
WHITESPACE = " \t\n\x0b\f\r"  # what the pattern \s matches


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def word_tokens(col: str | Column) -> Column:
    """Lower-cased word tokens; punctuation and empty tokens are dropped. Null stays null."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(WORD_PATTERN), 0)


def whitespace_tokens(col: str | Column) -> Column:
    """Lower-case and split at every single whitespace character.

    Inner and leading empty tokens are kept and trailing ones dropped; an empty
    string gives one empty token and a null gives null.  This is the behaviour of
    ``pyspark.ml.feature.Tokenizer``, written as an expression that tolerates nulls:
    trailing whitespace is stripped before splitting, which drops exactly the trailing
    empty tokens, and a text made only of whitespace gives no token at all.
    """
    text = F.lower(_c(col))
    stripped = F.rtrim(text, F.lit(WHITESPACE))  # far cheaper than a pattern, which is tried at every space
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\s", -1))
    )


def space_run_tokens(col: str | Column) -> Column:
    """Split at runs of whitespace, dropping empty tokens and keeping case."""
    return F.filter(F.split(_c(col), r"\s+", -1), lambda t: t != F.lit(""))


def remove_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop tokens whose lower-case form is in ``words``; others keep case and order."""
    stop = F.array(*[F.lit(w.lower()) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, F.lower(t)))


def ngrams(tokens: Column, n: int) -> Column:
    """Every run of ``n`` consecutive tokens joined by single spaces, in order.

    ``tokens`` should be a column reference: the lambda reads it once per position,
    so an inline tokenising expression would be re-evaluated for every n-gram.
    """
    windows = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - n + 1),
        lambda i: F.array_join(F.slice(tokens, i, n), " "),
    )
    return F.when(tokens.isNull(), F.lit(None)).when(F.size(tokens) >= n, windows).otherwise(
        F.array().cast("array<string>")
    )


def distinct_items(line: str | Column, sep: str = " ") -> Column:
    """Items of a separated line, empty pieces dropped, each kept once at its first place."""
    return F.array_distinct(F.filter(F.split(_c(line), sep, -1), lambda t: t != F.lit("")))
