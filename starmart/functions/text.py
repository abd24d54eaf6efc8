"""Word extraction for lexicon scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A word: a maximal run of Unicode letters.
LETTER_RUN = r"(\p{L}+)"


def letter_runs(text: Column | str) -> Column:
    """The maximal runs of Unicode letters of ``text``, as written."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(t, F.lit(LETTER_RUN), 1)


def letter_words(text: Column | str) -> Column:
    """Maximal runs of Unicode letters, each lower-cased; digits, apostrophes,
    punctuation, marks and emoji separate words. Null text gives null."""
    return F.transform(letter_runs(text), lambda w: F.lower(w))
