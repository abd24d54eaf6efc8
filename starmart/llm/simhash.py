"""Near-duplicate texts by SimHash fingerprints, compared bit-sliced.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes of
its word shingles; texts that differ in few places get fingerprints that differ
in few bits. Fingerprints at most ``max_bits`` apart are linked, and documents
connected by links form a group.

Finding the links loses none of them. The 64 bits are cut into ``max_bits + 2``
bands; two fingerprints with at most ``max_bits`` differing bits agree on at
least two whole bands, so comparing fingerprints that share a pair of bands is
enough. Within such a bucket the comparison is bit-sliced: fingerprints are
stored vertically, one machine word holding one bit of 64 fingerprints, and the
distances of a fingerprint to 64 others are counted at once by carry-save
addition. A block is abandoned as soon as all its distances exceed the radius.

Only distinct fingerprints are compared, so thousands of exact copies cost one.

Defined results for odd input: a null text has no words; a text without words
has fingerprint zero and is linked like any other; repeated document ids are
kept as rows of one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.rows import row_key
from starmart.llm.tiles import pair_tiles
from starmart.llm.unions import merge_links
from starmart.operators.components import component_members
from starmart.operators.skew import spread_join
from starmart.storage import materialize

BITS = 64
SEED = 42
#: Shingles hashed before their bits are counted; bounds the memory of long texts.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints of one bucket that a task compares with another such block.
BLOCK = 1 << 14
#: (fingerprint, word) pairs compared at once.
LANES_AT_ONCE = 1 << 16


def _bit_counts(hashes: list[int]) -> np.ndarray:
    words = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(words, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text``: ASCII letters lower-cased, words split at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        counts += _bit_counts([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                               for i in range(start, min(n, start + SHINGLES_AT_ONCE))])
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id") -> DataFrame:
    """(``key``, fp) per row of ``docs``; ``fp`` holds the 64 bits as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(fps.view(np.int64))], [key, "fp"])

    keyed = docs.select(key, F.col("text").cast("binary").alias("text"))
    return keyed.mapInArrow(compute, StructType([keyed.schema[key], StructField("fp", LongType())]))


def _band_masks(max_bits: int) -> list[int]:
    """Masks of every pair of bands; close fingerprints agree under at least one of them."""
    cuts = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    bands = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:], strict=False)]
    return [a | b for a, b in combinations(bands, 2)]


def _planes(fps: np.ndarray) -> np.ndarray:
    """(64, words): bit b of fingerprint i is bit i % 64 of ``planes[b, i // 64]``."""
    padded = np.zeros(-(-len(fps) // 64) * 64, "<u8")
    padded[:len(fps)] = fps
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _low_ones(n: np.ndarray) -> np.ndarray:
    """Words whose lowest ``n`` (0 to 64) bits are set."""
    n = n.astype(np.uint64)
    return np.where(n >= 64, ~np.uint64(0), (np.uint64(1) << (n % np.uint64(64))) - np.uint64(1))


def linked_pairs(fps: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j < ends[i], whose fingerprints differ in at most ``max_bits`` bits.

    ``ends[i]`` is where i's bucket ends; buckets lie one after another.
    """
    planes, order = _planes(fps), np.arange(len(fps))
    words = np.where(ends > order + 1, (ends - 1) // 64 - (order + 1) // 64 + 1, 0)
    counters = max_bits.bit_length() + 1
    # Counting starts high enough for the top bit to appear just beyond the radius.
    start = (1 << (counters - 1)) - 1 - max_bits
    done = np.concatenate([[0], np.cumsum(words)])
    for lo in range(0, int(done[-1]), LANES_AT_ONCE):
        flat = np.arange(lo, min(lo + LANES_AT_ONCE, int(done[-1])))
        i = np.searchsorted(done, flat, side="right") - 1
        w = (i + 1) // 64 + flat - done[i]
        near = _low_ones(np.clip(ends[i] - 64 * w, 0, 64)) & ~_low_ones(np.clip(i + 1 - 64 * w, 0, 64))
        count = [np.full(len(i), ~np.uint64(0) if start >> c & 1 else np.uint64(0)) for c in range(counters - 1)]
        for bit in range(BITS):
            same_bit = -(fps[i] >> np.uint64(bit) & np.uint64(1))
            carry = planes[bit][w] ^ same_bit
            for c, total in enumerate(count):
                count[c], carry = total ^ carry, total & carry
            near &= ~carry
            if bit % 8 == 7:
                alive = near != 0
                i, w, near, count = i[alive], w[alive], near[alive], [c[alive] for c in count]
        if len(i):
            lanes = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            k, lane = np.nonzero(lanes)
            yield i[k], 64 * w[k] + lane


def _link_buckets(max_bits: int):
    """Per bucket of a sorted partition: each fingerprint's group, as (node, other) edges."""
    def links(held: pa.Table) -> pa.RecordBatch:
        key, tile, fps, rep = (held[c].to_numpy() for c in ("bucket", "tile", "fp", "rep"))
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (tile[1:] != tile[:-1])]))
        ends = np.repeat(np.append(starts[1:], len(key)), np.diff(np.append(starts, len(key))))
        root = np.arange(len(key))
        for i, j in linked_pairs(fps.view(np.uint64), ends, max_bits):
            root = merge_links(root, i, j)
        linked = root != np.arange(len(key))
        return pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(rep[root[linked]])], ["node", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            key, tile = held["bucket"].to_numpy(), held["tile"].to_numpy()
            # The last bucket may go on in the next batch; a bucket has at most two blocks.
            last = int(np.argmax((key == key[-1]) & (tile == tile[-1])))
            if last >= BLOCK:
                yield links(held.slice(0, last))
                held = held.slice(last)
        if held is not None:
            yield links(held)

    return run


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(node, other) edges that connect exactly the fingerprints linked in (fp, rep).

    Not every pair: within a bucket each group is joined by edges to one member.
    """
    masks = _band_masks(max_bits)
    keyed = distinct.select("fp", "rep", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for k, m in enumerate(masks)])).alias("bucket"))
    tiled = pair_tiles(keyed, ["bucket"], "fp", BLOCK)
    return tiled.select("bucket", "tile", "fp", "rep").repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile").mapInArrow(_link_buckets(max_bits), "node long, other long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fp, component_id) per row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits, the document itself included; null if no document
    of the group has an id.
    """
    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = materialize(fingerprints(numbered, shingle_words), "fingerprints")
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    # Linked by fingerprint, which also documents without an id have.
    links = link_fingerprints(distinct.select("fp", F.col("fp").alias("rep")), max_bits)
    members = component_members(links, "node", "other")
    grouped = materialize(distinct.join(members, distinct["fp"] == members["node"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group")), "fingerprint_groups")
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    groups = spread_join(grouped, least, ["group"], "fp").select("fp", "component_id")
    return spread_join(marked, groups, ["fp"], "doc_id").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest doc_id.

    A row without doc_id stays only if its whole group has none. Rows that repeat a
    doc_id are compared by their texts like any others.
    """
    marked = fingerprints(docs.select(row_key().alias("row"), "text"), shingle_words, "row")
    distinct = materialize(marked.groupBy("fp").agg(F.min("row").alias("row")), "distinct_fingerprints")
    links = link_fingerprints(distinct.select("fp", F.col("fp").alias("rep")), max_bits)
    members = component_members(links, "node", "other")
    first = distinct.join(members, distinct["fp"] == members["node"], "left").groupBy(
        F.coalesce("component", "fp").alias("group")).agg(F.min("row").alias("_row"))
    return docs.withColumn("_row", row_key()).join(first.select("_row"), "_row", "left_semi").dropDuplicates(
        ["_row"]).select(*docs.columns)


def simhash_near_duplicates(spark, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return simhash_groups(docs, shingle_words=4, max_bits=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
