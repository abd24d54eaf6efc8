"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

The vocabularies are byte-pair models, whose encoding of a text is the one way to
cut it into pieces such that every two neighbours, encoded on their own, give these
two pieces again. That makes it a path problem: a cut at a position is possible or
not given the piece before it, and paths of adjoining stretches of text combine.

A document of more than ``CHUNK`` characters is split at fixed places, wherever they
fall, and its chunks are spread over all tasks. The boundary states of a split are
the pieces that may hold the character before it. Each chunk yields a transfer matrix
from the states at its start to those at its end, 0 where a valid path exists and
minus infinity where none does. Matrices combine by the (max, +) product, which is
associative; the products of all chunks before and after a split leave one state
there. Knowing its two states, each chunk then traces its own pieces independently.

No piece spans the start of a word, so inside a chunk only the words at its ends are
searched for paths; the library encodes what lies between. The result is what the
library gives for the whole text.

Defined results for odd input: null texts have null pieces, empty texts none; equal
giant texts are encoded once; an empty table gives an empty result. Decoding gives
the text back, except that the vocabulary's own blank sign (U+2581) becomes a blank.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmart.operators.skew import spread_join
from starmart.storage import materialize

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 1 << 15
#: Pairs of pieces that a worker remembers as fitting together or not.
REMEMBERED = 1 << 17
_BLANK = "▁"
_WORD_START = re.compile("(?<=[^ ]) ")
_NO_PATH = -np.inf

#: A piece in a text: where it starts and ends, and its text.
Piece = tuple[int, int, str]


class Encoder:
    """Encodes texts and stretches of texts with a byte-pair SentencePiece model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        # A line break joins no piece, so what follows it is encoded as it stands.
        self._lead = len(self.library.encode("\n"))
        plain = (self.library.id_to_piece(i).replace(_BLANK, " ") for i in range(self.library.get_piece_size()))
        # Some pieces are steps to longer ones only: their own text is encoded otherwise.
        self.pieces = {p for p in plain if len(self.stretch(p)) == 1}
        self.longest = max(map(len, self.pieces))
        self._bytes = [self._plain(i) for i in range(self.library.get_piece_size())]
        self._fits: dict[tuple[str, str], bool] = {}

    def stretch(self, text: str) -> list[int]:
        """Pieces of ``text`` without the blank that the library puts before a text."""
        return self.library.encode("\n" + text)[self._lead:]

    def _plain(self, piece: int) -> bytes:
        if self.library.is_byte(piece):
            return bytes([int(self.library.id_to_piece(piece)[3:-1], 16)])
        return b"" if self.library.is_control(piece) else self.library.id_to_piece(piece).replace(_BLANK, " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.library.encode(text)

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the blank that stands before every encoded text."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    def _fit(self, before: str, after: str) -> bool:
        """Whether the two pieces stay as they are next to each other."""
        known = self._fits.get((before, after))
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            known = self._fits[before, after] = (
                self.stretch(before + after) == self.stretch(before) + self.stretch(after))
        return known

    def _is_piece(self, text: str) -> bool:
        return text in self.pieces or len(text) == 1  # other characters become bytes

    def states(self, text: str, at: int) -> list[Piece]:
        """Pieces that may hold the character before ``at``; none at the start of a text."""
        return [(i, j, text[i:j]) for i in range(max(0, at - self.longest), at)
                for j in range(at, min(len(text), i + self.longest) + 1) if self._is_piece(text[i:j])]

    def _paths(self, text: str, start: int, before: str | None, end: int) -> dict[int, Piece]:
        """For every position up to ``end`` that a valid path from ``start`` reaches, its last piece."""
        last: dict[int, Piece] = {start: (start, start, before or "")}
        for j in range(start + 1, end + 1):
            for i in range(max(start, j - self.longest), j):
                piece = text[i:j]
                if i in last and self._is_piece(piece) and (not last[i][2] or self._fit(last[i][2], piece)):
                    last[j] = (i, j, piece)
                    break
        return last

    def _inner(self, text: str, start: int, end: int) -> tuple[int, int] | None:
        """The first and the last start of a word from ``start`` to before ``end``."""
        found = [m.start() for m in _WORD_START.finditer(text, start, end)]
        return (found[0], found[-1]) if found else None

    def transfer(self, text: str, start: int, end: int) -> np.ndarray:
        """The chunk's matrix from the states at ``start`` to those at ``end``.

        ``text`` goes on for a piece's length on both sides where the document does;
        a document's own start and end have one state.
        """
        entries = self.states(text, start) or [(0, 0, "")]
        exits = self.states(text, end) if end < len(text) else [None]
        out, tails = np.full((len(entries), len(exits)), _NO_PATH), {}
        for a, (_, begin, before) in enumerate(entries):
            inner = self._inner(text, begin, end)
            if inner is None:
                ways = self._paths(text, begin, before, min(len(text), end + self.longest))
            elif inner[0] not in self._paths(text, begin, before, inner[0]):
                continue
            else:
                if inner[1] not in tails:
                    tails[inner[1]] = self._paths(text, inner[1], None, min(len(text), end + self.longest))
                ways = tails[inner[1]]
            for b, piece in enumerate(exits):
                if ways.get(end) if piece is None else ways.get(piece[1]) == piece:
                    out[a, b] = 0
        return out

    def trace(self, text: str, start: int, end: int, entry: int, leave: int) -> list[int]:
        """Pieces of the chunk, given its states: from the entry's end to the exit's."""
        _, begin, before = (self.states(text, start) or [(0, 0, "")])[entry]
        stop = self.states(text, end)[leave][1] if end < len(text) else end
        inner = self._inner(text, begin, end)
        if inner is None:
            return self._walk(text, begin, before, stop)
        first, last = inner
        return self._walk(text, begin, before, first) + self.stretch(text[first:last]) + self._walk(text, last, None, stop)

    def _walk(self, text: str, start: int, before: str | None, stop: int) -> list[int]:
        ways, pieces, at = self._paths(text, start, before, stop), [], stop
        while at > start:
            at, _, piece = ways[at]
            pieces.append(piece)
        return [i for piece in reversed(pieces) for i in self.stretch(piece)]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) product: the transfer matrix of two adjoining chunks."""
    return (a[:, :, None] + b[None]).max(axis=1)


def settle(matrices: list[np.ndarray]) -> list[int]:
    """The state at each split, outer ends included, that lies on the path through all chunks."""
    ahead = list(accumulate(matrices, combine))
    behind = list(accumulate(reversed(matrices), lambda after, m: combine(m, after)))[::-1]
    return [0, *(int((a[0] + b[:, 0]).argmax()) for a, b in zip(ahead, behind[1:], strict=False)), 0]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """One encoder per worker process and model."""
    return Encoder(model)


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _id_lists(encode: Callable[[str], list[int]], texts: pa.Array) -> pa.Array:
    """The ids of each text, gathered as plain 32-bit numbers: batches hold millions of them."""
    ids, ends = array("i"), [0]
    for text in texts:
        ids.extend(encode(text.as_py()) if text.is_valid else ())
        ends.append(len(ids))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)),
                                    mask=texts.is_null() if texts.null_count else None)


def pieces_column(text: Column, model: bytes) -> Column:
    """Piece ids of a text column."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(encoder(model).encode, texts)

    # Otherwise the planner would encode again for every use of the column.
    return encode.asNondeterministic()(text)


def text_column(pieces: Column, model: bytes) -> Column:
    """The text of a column of piece ids."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        text, flat, ends = encoder(model).decode, ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().fill_null(0))
        starts = [0, *ends[:-1]]
        return pa.array((text(flat[a:b].tolist()) if known else None
                         for a, b, known in zip(starts, ends, ids.is_valid().to_pylist(), strict=True)), pa.string())

    return decode(pieces)


def _giant_pieces(texts: DataFrame, model: bytes, chunk: int) -> DataFrame:
    """(_key, pieces) of (_key, text) whose texts need several chunks."""
    margin = encoder(model).longest
    # The library puts a blank before every text.
    numbered = texts.select("_key", F.concat(F.lit(" "), F.replace("text", F.lit(_BLANK), F.lit(" "))).alias("text")).withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.ceil(F.length("text") / chunk).cast("int") - 1)))
    at = F.greatest(F.col("n") * chunk - margin, F.lit(0))
    chunks = materialize(numbered.select(
        "_key", "n", (F.col("n") * chunk - at).alias("start"),
        (F.least((F.col("n") + 1) * chunk, F.length("text")) - at).alias("end"),
        F.substring("text", at + 1, (F.col("n") + 1) * chunk + margin - at).alias("text")
    ).repartition("_key", "n"), "giant_chunks")

    @F.arrow_udf("array<array<double>>")
    def transfer(text: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), start.to_pylist(), end.to_pylist(), strict=True)
        return pa.array([encoder(model).transfer(*row).tolist() for row in rows], pa.list_(pa.list_(pa.float64())))

    @F.arrow_udf("array<int>")
    def states(matrices: pa.Array) -> pa.Array:
        return pa.array([settle([np.array(m) for m in ms]) for ms in matrices.to_pylist()], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def trace(text: pa.Array, start: pa.Array, end: pa.Array, entry: pa.Array, leave: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (text, start, end, entry, leave)), strict=True)
        return pa.array([encoder(model).trace(*row) for row in rows], pa.list_(pa.int32()))

    in_order = lambda value: F.transform(F.array_sort(F.collect_list(F.struct("n", value))), lambda c: c[value])
    matrices = chunks.select("_key", "n", transfer("text", "start", "end").alias("matrix"))
    settled = matrices.groupBy("_key").agg(in_order("matrix").alias("all")).select("_key", states("all").alias("states"))
    traced = chunks.join(settled, "_key").select("_key", "n", trace(
        "text", "start", "end", F.get("states", F.col("n")), F.get("states", F.col("n") + 1)).alias("ids"))
    return traced.groupBy("_key").agg(F.flatten(in_order("ids")).alias("pieces"))


def _checked_pieces(text: Column, model: bytes) -> Column:
    """Struct of the piece ids of a text column and whether they give the text back."""
    @F.arrow_udf("pieces array<int>, round_trip boolean")
    def check(texts: pa.Array) -> pa.Array:
        both, same = encoder(model), []

        def encode(t: str) -> list[int]:
            ids = both.encode(t)
            same.append(both.decode(ids) == t.replace(_BLANK, " "))
            return ids

        ids = _id_lists(encode, texts)
        known = iter(same)
        return pa.StructArray.from_arrays(
            [ids, pa.array([next(known) if v else True for v in texts.is_valid().to_pylist()])], ["pieces", "round_trip"])

    return check.asNondeterministic()(text)


def encode_documents(docs: DataFrame, model: bytes, chunk: int = CHUNK, check: bool = False) -> DataFrame:
    """``docs`` with ``pieces``, the piece ids of ``text``.

    With ``check`` also ``round_trip``: whether the pieces decode to the text.
    """
    giant = F.coalesce(F.length("text") >= chunk, F.lit(False))
    small, text = docs.where(~giant), F.col("text")
    large = docs.where(giant).withColumn("_key", F.sha2("text", 256))
    encoded = materialize(_giant_pieces(
        large.select("_key", "text").dropDuplicates(["_key"]), model, chunk), "giant_pieces")
    large = spread_join(large, encoded, ["_key"], "doc_id").drop("_key")
    if check:
        small = small.withColumn("_both", _checked_pieces(text, model)).select(*docs.columns, "_both.*")
        large = large.withColumn("round_trip", text_column(F.col("pieces"), model) == F.replace(text, F.lit(_BLANK), F.lit(" ")))
    else:
        small = small.withColumn("pieces", pieces_column(text, model))
    return small.unionByName(large)


def document_pieces(spark, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Pieces of every document, and whether they decode to its text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, read_model(model_path), check=True).select(
        "doc_id", "pieces", F.array_size("pieces").alias("n_pieces"), "round_trip")
