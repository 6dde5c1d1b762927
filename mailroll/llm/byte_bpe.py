"""Byte-level BPE encoding and decoding of whole texts with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How the vocabulary's texts are split into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in parts of about this many characters.
PART_CHARS = 100_000

# No piece of PATTERN holds white space after other characters, so one always ends here.
_SAFE = re.compile(r"(?<=\S)(?=\s)")


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabularies of tokenizer files.

    Printable bytes stand for themselves, the others for the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={}
    )


def split_safely(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Parts of at least ``size`` characters whose encodings follow each other as the whole text's does."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start: cut.start()]
        start = cut.start()
    yield text[start:]


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` for each row of ``docs(doc_id, text)``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.  A
    null text is encoded as an empty one, to no tokens.  Texts that look like
    special tokens are ordinary text.  ``ranks_file`` is read here and sent to
    the tasks.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoding(ranks)
        for batch in batches:
            for rows in _rows(batch):
                ids = []
                for text in rows["text"]:
                    parts = [encoder.encode_ordinary(part) for part in split_safely(text.as_py() or "")]
                    ids.append(np.concatenate([np.array(x, "<u4") for x in parts]))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "n_tokens", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "cast(text as string) text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with its ``ids`` and the bytes they stand for in a last column, ``decoded``."""
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoding(ranks)
        for batch in batches:
            for rows in _rows(batch):
                texts = [encoder.decode_bytes(np.frombuffer(x.as_py(), "<u4").tolist()) for x in rows["ids"]]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names=[*rows.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")


def _rows(batch: pa.RecordBatch, size: int = 500) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, size):
        yield batch.slice(start, size)
