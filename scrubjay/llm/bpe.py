"""Byte-level BPE encoding and decoding of a text column.

A text is cut into pieces by the vocabulary's split pattern, and each piece is encoded on its
own. The ids are those that repeated merging by rank gives, found in time linear in the piece:

* An Aho-Corasick automaton over the vocabulary (bytes mapped to Latin-1 characters) gives the
  longest token that starts at each byte.
* Two tokens may stand side by side only if merging their joined bytes gives the same two
  tokens again. A sequence whose neighbours all fit is exactly the merged sequence.
* The encoder takes the longest token that fits its left neighbour. Where none fits it steps
  back, marks the position as a dead end and tries the next shorter token.

A pair is judged by going back through the merges that made the two tokens: it fits unless parts
that lay side by side at some moment would have merged across the border. The answer is
remembered, and so are the ids of recent pieces.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.sources.parquet import scan_table

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries that a memo may hold before it starts afresh.
MEMO_SIZE = 400_000
#: Longer pieces are encoded each time, so that the memo stays small.
MEMO_PIECE_CHARS = 64
#: Rows whose results a worker holds before it hands them on.
SLICE_ROWS = 256


@lru_cache(maxsize=2)
def token_table(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token id. Decoding needs no more than this."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in lines}


def decode_ids(tokens: dict[int, bytes], ids: np.ndarray) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


class PieceMemo(dict):
    """Packed token ids of pieces, found by ``encode_piece`` when they are first asked for."""

    def __init__(self, encode_piece: Callable[[str], list[int]]):
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.encode_piece(piece)).tobytes()
        if len(piece) <= MEMO_PIECE_CHARS:
            if len(self) >= MEMO_SIZE:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCodec:
    """Encodes texts to token ids and back, for one vocabulary in the ``.tiktoken`` format.

    Every token must rank after the tokens it is merged from, as training gives them.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.tokens = token_table(rank_file)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}
        #: The two tokens that each token is merged from. Single bytes have none.
        self.halves: dict[int, list[int]] = {}
        for token, rank in self.ranks.items():
            if len(token) > 1 and len(halves := self.merge(token, rank)) == 2:
                self.halves[rank] = halves
            elif len(token) > 1 and self.merge(token) == [rank]:
                raise ValueError(f"token {rank} ranks before a token that it is merged from")
        usable = {token for token, rank in self.ranks.items() if len(token) == 1 or rank in self.halves}
        for token in usable:
            rank = self.ranks[token]
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
            prefix = next((token[:k] for k in range(len(token) - 1, 0, -1) if token[:k] in usable), None)
            if prefix is not None:
                self.shorter[rank] = self.ranks[prefix]
        self.automaton.make_automaton()
        self.pieces = PieceMemo(self.encode_piece)
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes, below: float = math.inf) -> list[int]:
        """Ids of a short byte string by the definition: join the lowest-ranked pair, repeat.

        Only pairs that rank before ``below`` are joined.
        """
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest >= below:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging keeps the two tokens apart when they stand side by side."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MEMO_SIZE:
                self.pairs.clear()
            known = self.pairs[left, right] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: int, right: int) -> bool:
        tokens, halves = self.tokens, self.halves
        left_ends = right_ends = math.inf  # the merges that take in the part at either side of the border
        while True:
            across = self.ranks.get(tokens[left] + tokens[right], math.inf)
            if across < left_ends and across <= right_ends:  # of equal merges the leftmost comes first
                return False
            if left in halves and (right not in halves or left > right):  # undo the later merge
                left_ends, left = left, halves[left][1]
            elif right in halves:
                right_ends, right = right, halves[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8")
        if data in self.ranks:
            return [self.ranks[data]]
        characters = data.decode("latin-1")
        greedy = [token for _, (token, _) in self.automaton.iter_long(characters)]
        if all(map(self.fits, greedy, greedy[1:])):  # nothing to step back from
            return greedy
        longest = [0] * len(data)
        for end, (token, before) in self.automaton.iter(characters):
            longest[end - before] = token  # longer matches from the same start end later
        ids: list[int] = []
        dead_ends: set[int] = set()
        at, token = 0, longest[0]
        while True:
            end = at + self.sizes[token]
            if end not in dead_ends and (not ids or self.fits(ids[-1], token)):
                ids.append(token)
                if end == len(data):
                    return ids
                at, token = end, longest[end]
            elif token in self.shorter:
                token = self.shorter[token]
            else:
                dead_ends.add(at)
                token = ids.pop()
                at -= self.sizes[token]

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return decode_ids(self.tokens, ids)


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    """One codec per Python worker, kept for its later tasks."""
    return BytePairCodec(rank_file, pattern)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in smaller portions, so that results of a large batch are never held whole."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def token_ids(text: Column | str, rank_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers.

    ``rank_path`` is a ``.tiktoken`` rank file that the Spark driver can read. A null or empty
    text gives no ids (an empty binary value).
    """
    rank_file = Path(rank_path).read_bytes()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = codec(rank_file, pattern)
        for texts in _slices(batches):
            yield pa.array((encoder.encode(text.as_py() or "").tobytes() for text in texts), pa.binary())

    return encode(text)


def decoded_bytes(ids: Column | str, rank_path: str) -> Column:
    """The bytes that packed token ids stand for. Null gives an empty value."""
    rank_file = Path(rank_path).read_bytes()

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = token_table(rank_file)
        for packed in _slices(batches):
            yield pa.array((decode_ids(tokens, np.frombuffer(ids.as_py() or b"", "<u4")) for ids in packed), pa.binary())

    return decode(ids)


def token_round_trip(text: Column | str, rank_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of each text's packed ``token_ids`` and the bytes ``decoded`` from them.

    One Python worker per task does both; :func:`token_ids` and :func:`decoded_bytes` in one
    query need two. A null or empty text gives two empty values.
    """
    rank_file = Path(rank_path).read_bytes()

    @F.arrow_udf("token_ids binary, decoded binary")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = codec(rank_file, pattern)
        for texts in _slices(batches):
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            arrays = [pa.array((x.tobytes() for x in ids), pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
            yield pa.StructArray.from_arrays(arrays, names=["token_ids", "decoded"])

    return convert(text)


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed, see :func:`token_ids`) and ``n_tokens``.

    Columns of these names that ``docs`` already has are replaced; all others are kept, and so
    are repeated rows.
    """
    return docs.withColumn("token_ids", token_ids(text, rank_path)).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


def document_tokens(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document.

    ``rank_path`` defaults to the multilingual vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    path = rank_path or default_rank_path()
    docs = scan_table(spark, tables_dir, "documents").select("doc_id", token_round_trip("text", path).alias("t"))
    return docs.select("doc_id", "t.*").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
