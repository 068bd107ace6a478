"""Text columns: Unicode-aware stripping, capitalisation and term extraction.

Java's ``\\s`` and ``\\w`` are ASCII-only; every pattern here uses Unicode classes,
so Cyrillic words, non-breaking spaces and tabs are handled like Latin text.
All functions return Columns and run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break and other spaces).
EDGE_SPACE = r"(?U)^\s+|\s+$"
# A run of Unicode white space, the separator of words.
SPACE_RUN = r"(?U)\s+"
# A word token: two or more letters, digits or underscores.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def capitalize(c: Column) -> Column:
    """Upper-case the first character and lower-case the rest; inner spaces stay."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def normalize_label(c: Column) -> Column:
    """Strip, then capitalise: ``'\\tв  работе '`` becomes ``'В  работе'``."""
    return capitalize(strip(c))


def fill_blank(c: Column, default: str) -> Column:
    """Strip; a null or empty result becomes ``default``."""
    s = strip(c)
    return F.when(s.isNull() | (s == ""), F.lit(default)).otherwise(s)


def words(text: Column) -> Column:
    """Non-empty runs of non-space characters of lower-cased ``text``."""
    return F.filter(F.split(F.lower(text), SPACE_RUN), lambda w: w != "")


def char_ngram_terms(text: Column, n_min: int = 3, n_max: int = 5) -> Column:
    """Character n-grams inside space-padded words, as an array of terms.

    Each word of the lower-cased text is padded with one space on each side; every
    substring of length ``n_min`` to ``n_max`` is a term (counted in code points).
    A padded word shorter than ``n_max`` yields only the lengths it has.
    """

    def grams(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        size = F.length(padded)
        lengths = F.sequence(F.lit(n_min), F.least(F.lit(n_max), size))
        return F.flatten(
            F.transform(
                lengths,
                lambda n: F.transform(
                    F.sequence(F.lit(1), size - n + 1), lambda i: F.substring(padded, i, n)
                ),
            )
        )

    return F.flatten(F.transform(words(text), grams))


def word_tokens(text: Column) -> Column:
    """Maximal runs of two or more word characters of lower-cased ``text``, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0)


def word_ngram_terms(text: Column) -> Column:
    """Word unigrams and bigrams (adjacent tokens joined by one space)."""
    tokens = word_tokens(text)
    pairs = F.when(
        F.size(tokens) >= 2,
        F.zip_with(
            F.slice(tokens, 1, F.size(tokens) - 1),
            F.slice(tokens, 2, F.size(tokens) - 1),
            lambda a, b: F.concat(a, F.lit(" "), b),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.concat(tokens, pairs)
