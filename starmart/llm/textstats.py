"""Counts over whole texts that quality rules and classifiers build on."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = "#*$%&|<>"
#: Counts per text. Words are runs without ASCII white space.
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_letters", "n_capitals", "n_sentence_ends", "n_lines")

_WORD, _SYMBOL, _LETTER, _CAPITAL, _END = (1 << k for k in range(5))
#: What each byte counts for; a code point counts at its first byte.
_KIND = np.zeros(256, np.uint8)
_KIND[[b for b in range(256) if b not in b" \t\n\v\f\r" and not 0x80 <= b < 0xC0]] |= _WORD
_KIND[list(SYMBOLS.encode())] |= _SYMBOL
_KIND[[b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0]] |= _LETTER
_KIND[[b for b in range(256) if chr(b).isascii() and chr(b).isupper()]] |= _CAPITAL
_KIND[list(b".!?")] |= _END


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """Words in 3-word windows that occur twice or more, and distinct words."""
    n, seen, fresh = len(words), {}, count()
    ids = np.fromiter((seen.setdefault(w, i) for w, i in zip(words, fresh, strict=False)), np.int64, n)
    if n < 4:
        return 0, len(seen)
    if n < 1 << 20:
        pairs = ids[:-1] * n + ids[1:]
    else:  # the numbers of three words no longer fit into one
        pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, which, times = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= again
    return int(covered.sum()), len(seen)


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """``FIELDS`` of one UTF-8 text; all zero for a null or empty one."""
    if not text:
        return (0,) * len(FIELDS)
    words, kinds = text.split(), np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=32)
    of = lambda kind: int(kinds[np.flatnonzero(np.arange(32) & kind)].sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated, distinct = repeated_words(words)
    return (len(words), of(_WORD), of(_SYMBOL), len(lines) - len(set(lines)), repeated,
            distinct, of(_LETTER), of(_CAPITAL), of(_END), len(lines))


@F.arrow_udf(StructType([StructField(f, LongType()) for f in FIELDS]))
def _counts(texts: pa.Array) -> pa.Array:
    rows = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, len(FIELDS))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], list(FIELDS))


def counts_column(text: str = "text") -> Column:
    """Struct of ``FIELDS`` for a text column."""
    return _counts(F.col(text).cast("binary"))
