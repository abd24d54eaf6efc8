"""Hashed and content-derived keys as native column expressions.

``category_hash`` is the standard MurmurHash3 x86 32-bit hash (seed 0) of a
string's UTF-8 bytes, folded to a non-negative int by ``abs``. Spark's own
``hash`` uses another seed and tail handling, so the algorithm is spelled out
here with Spark SQL higher-order functions: the bytes are read from their hex
form, four at a time, little-endian, and folded with ``aggregate``. All
arithmetic runs on bigint values kept below 2**32, and every product is split
so it stays below 2**49, so nothing overflows under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MASK32 = 0xFFFFFFFF
# MurmurHash3 x86_32 constants: block multipliers, mixing step and finalizer.
C1 = 0xCC9E2D51
C2 = 0x1B873593
N_ADD = 0xE6546B64
F1 = 0x85EBCA6B
F2 = 0xC2B2AE35


def _mul32(a: str, c: int) -> str:
    """(a * c) mod 2**32 for 0 <= a < 2**32, with the constant split in 16-bit halves."""
    lo, hi = c & 0xFFFF, c >> 16
    return f"((({a}) * {lo}) + shiftleft((({a}) * {hi}) & 65535, 16)) & {MASK32}"


def _rotl(x: str, r: int) -> str:
    return f"((shiftleft({x}, {r}) | shiftright({x}, {32 - r})) & {MASK32})"


def _le_word(hexstr: str) -> str:
    """Little-endian value of up to four bytes given as 2..8 hex digits."""
    rev = (
        f"concat(substring({hexstr}, 7, 2), substring({hexstr}, 5, 2), "
        f"substring({hexstr}, 3, 2), substring({hexstr}, 1, 2))"
    )
    return f"cast(conv({rev}, 16, 10) as bigint)"


def _steps(start: str, var: str, steps: list[str]) -> str:
    """Apply ``steps`` (expressions of ``var``) in order to ``start``, as one fold.

    Folding over step numbers keeps the expression flat: each intermediate
    value is bound once, however often a step uses it.
    """
    cases = " ".join(f"WHEN {i} THEN {e}" for i, e in enumerate(steps[:-1]))
    body = f"CASE s {cases} ELSE {steps[-1]} END"
    codes = ", ".join(str(i) for i in range(len(steps)))
    return f"aggregate(array({codes}), {start}, ({var}, s) -> {body})"


def murmur3_32_sql(label: str) -> str:
    """SQL for the signed MurmurHash3 x86_32 (seed 0) of the UTF-8 bytes of ``label``."""
    n = "(length(hx) div 2)"
    nb = f"({n} div 4)"
    words = (
        f"transform(filter(sequence(0, {nb}), i -> i < {nb}), "
        f"i -> {_le_word('substring(hx, i * 8 + 1, 8)')})"
    )
    mixed = f"transform({words}, w -> {_steps('w', 'k', [_mul32('k', C1), _rotl('k', 15), _mul32('k', C2)])})"
    folded = f"aggregate({mixed}, cast(0 as bigint), (h, k) -> (({_rotl('(h ^ k)', 13)}) * 5 + {N_ADD}) & {MASK32})"
    tail = _steps(_le_word(f"substring(hx, {nb} * 8 + 1, 8)"), "t",
                  [_mul32("t", C1), _rotl("t", 15), _mul32("t", C2)])
    with_tail = f"({folded}) ^ if({n} % 4 > 0, {tail}, cast(0 as bigint))"
    final = _steps(with_tail, "h", [
        f"h ^ {n}",
        "h ^ shiftright(h, 16)",
        _mul32("h", F1),
        "h ^ shiftright(h, 13)",
        _mul32("h", F2),
        "h ^ shiftright(h, 16)",
        "if(h >= 2147483648, h - 4294967296, h)",
    ])
    return f"cast(transform(array(hex(encode({label}, 'UTF-8'))), hx -> {final})[0] as int)"


def murmur3_32(col_name: str) -> Column:
    """Signed MurmurHash3 x86_32 (seed 0) of a string column's UTF-8 bytes; null stays null."""
    return F.expr(murmur3_32_sql(f"`{col_name}`"))


def category_hash(col_name: str) -> Column:
    """abs(MurmurHash3) as int; the minimum int has no positive counterpart and stays negative."""
    h = murmur3_32(col_name)
    return F.when(h == F.lit(-2147483648), h).otherwise(F.abs(h))


#: Lowest bits of a content key, which tell tuples with equal hashes apart.
RANK_BITS = 3


def content_hash(*cols: str | Column) -> Column:
    """60 bits of an MD5 over the values of ``cols``, as a bigint.

    The values are written as one JSON object (nulls kept, strings escaped, so no
    two different tuples share an encoding).
    """
    parts = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        parts.append(col.alias(f"k{i}"))
    payload = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return F.conv(F.substring(F.md5(payload), 1, 15), 16, 10).cast("bigint")


def with_content_key(tuples: DataFrame, name: str, cols: Sequence[Column], hashed: Column | None = None) -> DataFrame:
    """Distinct ``tuples`` of the values ``cols`` with a unique bigint key column ``name``.

    The key is a hash of the content followed by the tuple's place, in order of its
    values, among the tuples with the same hash. So it is the same on every rerun
    over the same tuples, needs no global numbering, and stays unique when hashes
    meet. ``hashed`` replaces the hash.
    """
    same_hash = Window.partitionBy("_hash").orderBy(*[c.asc_nulls_first() for c in cols])
    place = F.row_number().over(same_hash) - 1
    # A ninth tuple of one hash would reach into the next hash's keys.
    checked = F.when(place < 1 << RANK_BITS, place).otherwise(
        F.raise_error(F.lit("too many tuples share a content hash")).cast("int"))
    return tuples.withColumn("_hash", content_hash(*cols) if hashed is None else hashed).withColumn(
        name, F.shiftleft("_hash", RANK_BITS) + checked).drop("_hash")


def normalized_double(c: str) -> Column:
    """A double with -0.0 turned into 0.0 (for keys over grouped doubles)."""
    return F.col(c) + F.lit(0.0)
