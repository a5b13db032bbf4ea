"""Byte-level BPE: texts to token ids and back to the same bytes.

The merge ranks come from a local ``.tiktoken`` file.  The file is read once
where the plan is made and broadcast (a vocabulary has a fixed size of a few
MB), so executors need no copy of it.  Token ids travel as one binary value
per text, four little-endian bytes an id, which is half the size of an array
of longs and can be hashed or stored as it is.

A long text is cut into pieces before it is tokenised.  A cut is made only
before white space that follows another character: no match of the split
pattern holds such a place inside, and only white space looks at what
follows it, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.pandas.functions import arrow_udf

from .text_bytes import ready_workers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
_SAFE_CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters, cut only where
    no match of the split pattern can reach across."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=4)
def encoding_of(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokeniser of a rank file's content; kept by each Python worker."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    """The ids of ``text``, without special tokens, as little-endian 32-bit integers."""
    return b"".join(np.asarray(encoding.encode_ordinary(p), "<u4").tobytes() for p in pieces(text))


def codec(
    spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN
) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """``encode`` (text column to packed ids) and ``decode`` (packed ids to
    the bytes of the text) for the vocabulary in ``rank_path``.

    A null text has no ids, like an empty one; it decodes to no bytes.
    """
    ready_workers(spark)
    with open(rank_path, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoding = encoding_of(shared.value, pattern)
        return pa.array([token_ids(encoding, t.as_py() or "") for t in texts], pa.binary())

    def decode_batch(ids: pa.Array) -> pa.Array:
        encoding = encoding_of(shared.value, pattern)
        return pa.array(
            [encoding.decode_bytes(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in ids], pa.binary()
        )

    hints = {"return": pa.Array}
    encode_batch.__annotations__ = hints | {"texts": pa.Array}
    decode_batch.__annotations__ = hints | {"ids": pa.Array}
    return arrow_udf(encode_batch, "binary"), arrow_udf(decode_batch, "binary")
