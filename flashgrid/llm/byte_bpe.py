"""Byte-level BPE through a sentencepiece model serialised from a rank file.

Each token becomes a piece whose characters stand for bytes and whose score is its
negative rank, so sentencepiece merges in rank order.  The text is split before, and
every part is encoded on its own.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from flashgrid.llm.chunks import PartEncoder, id_array

def _mapped(data: bytes) -> str:
    """A character for each byte, from U+0100 on, none of which is a space."""
    pairs = bytearray(b"\1") * (2 * len(data))
    pairs[::2] = data
    return pairs.decode("utf-16-le")


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _message(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def read_ranks(lines: bytes) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines.splitlines())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("the ranks have gaps")
    return [ranks[k] for k in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model with the tokens as pieces and identity normalisation."""
    pieces = [_message(1, _message(1, _mapped(t).encode()) + b"\x15" + struct.pack("<f", -k)) for k, t in enumerate(tokens)]
    unknown = _message(1, _message(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _number(3, 2))
    # Model type BPE, vocabulary size, and the ids of <unk> and of the absent <s>, </s>, <pad>.
    absent = (1 << 64) - 1
    trainer = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
    trainer += b"".join(_number(f, absent) for f in (41, 42, 43))
    normaliser = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join([*pieces, unknown, _message(2, trainer), _message(3, normaliser)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBpe:
    """Encodes and decodes texts with the ids of a rank file."""

    def __init__(self, tokens: list[bytes], known: int = 400_000):
        self.tokens = tokens
        self.ranks = {t: k for k, t in enumerate(tokens)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.encoder = PartEncoder(self._encode, limit=known)

    def _encode(self, parts: list[str]) -> list[bytes]:
        """The ids of each part; a part that is a token itself isn't merged."""
        data = [p.encode() for p in parts]
        ranks = list(map(self.ranks.get, data))
        merged = iter(self._model.encode([_mapped(d) for d, r in zip(data, ranks) if r is None], out_type=int, num_threads=1))
        return [struct.pack("<I", r) if r is not None else _packed(next(merged)) for r in ranks]

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return np.frombuffer(self.encoder.group([text])[0], "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def decoded(tokens: pa.BinaryArray, rows: pa.ListArray) -> pa.BinaryArray:
    """The joined bytes of each row's tokens; null rows give none."""
    parts = pa.ListArray.from_arrays(rows.offsets, tokens.take(rows.values))
    return pc.if_else(rows.is_valid(), pc.binary_join(parts, b""), b"")


def _tokens(name: str) -> list[bytes]:
    with open(SparkFiles.get(name), "rb") as file:
        return read_ranks(file.read())


@lru_cache(2)
def _loaded(name: str, known: int) -> ByteBpe:
    return ByteBpe(_tokens(name), known)


def encode(spark: SparkSession, rank_file: str, text: str = "text", known: int = 400_000) -> Column:
    """A column with the ids of a text column as ``array<int>``; null texts have none.

    The rank file, which may be any path Spark reads, is sent to every worker.  A worker
    keeps the ids of up to ``known`` stretches of text; fewer take less memory and more time.
    """
    name = rank_file.rsplit("/", 1)[-1]
    spark.sparkContext.addFile(rank_file)

    @arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _loaded(name, known)
        for texts in batches:
            yield id_array([ids for group in bpe.encoder.texts(texts) for ids in group])

    return to_ids(text)


def decode(spark: SparkSession, rank_file: str, ids: str = "ids") -> Column:
    """A binary column with the bytes that a column of ids stands for; null ids give none."""
    name = rank_file.rsplit("/", 1)[-1]
    spark.sparkContext.addFile(rank_file)

    @arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(_tokens(name), pa.binary())  # decoding needs no model, which saves memory
        for rows in batches:
            yield decoded(tokens, rows)

    return to_bytes(ids)
