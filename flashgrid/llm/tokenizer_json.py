"""Token ids of documents by a byte-level BPE tokenizer in a JSON file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from flashgrid.llm.chunks import PartEncoder
from flashgrid.llm.token_files import id_type

# Such tokenizers write printable bytes as they are and the others as characters from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHARACTERS = {b: b for b in _PRINTED} | {b: 256 + k for k, b in enumerate(sorted(set(range(256)) - set(_PRINTED)))}


@lru_cache(2)
def _loaded(name: str) -> PartEncoder:
    tokenize = Tokenizer.from_file(SparkFiles.get(name)).model.tokenize

    def encode(parts: list[str]) -> Iterator[bytes]:
        for part in parts:
            ids = [token.id for token in tokenize(part.encode().decode("latin-1").translate(_CHARACTERS))]
            yield struct.pack(f"<{len(ids)}I", *ids)

    return PartEncoder(encode)


def document_ids(docs: DataFrame, file: str, end: int) -> tuple[DataFrame, int]:
    """``doc_id, ids`` of all rows, and the size of the vocabulary.

    ``ids`` are packed as ``token_files`` takes them and close with the id ``end``; a null
    text has no other.  Special tokens in a text are ordinary text.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(file)
    name = file.rsplit("/", 1)[-1]
    vocabulary = max(Tokenizer.from_file(SparkFiles.get(name)).get_vocab().values()) + 1
    kind = id_type(vocabulary)
    closing = np.array([end], kind).tobytes()

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _loaded(name)
        for texts in batches:
            groups = [[np.frombuffer(ids, "<u4").astype(kind).tobytes() + closing for ids in group] for group in encoder.texts(texts)]
            yield pa.array([ids for group in groups for ids in group], pa.binary())

    return docs.select("doc_id", encode("text").alias("ids")), vocabulary
