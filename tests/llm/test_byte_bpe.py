from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from followlens.llm import byte_bpe
from followlens.llm.queries import default_rank_path

from .rows import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, "<|endoftext|>", "it's  we'll\n\n  x", " " * 200_000, "a" * 100_000, prose(5, 30000) + "   \n\n  '"]


@pytest.fixture(scope="module")
def encoding():
    with open(default_rank_path(), "rb") as f:
        return byte_bpe.encoding_of(f.read())


def test_ids_equal_the_library_and_decode_to_the_text(spark, encoding):
    encode, decode = byte_bpe.codec(spark, default_rank_path())
    rows = documents(spark, TEXTS).select("doc_id", encode("text").alias("ids")).select("*", decode("ids").alias("back")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert r.back == text.encode()


@pytest.mark.parametrize("size", [1, 3, 50])
def test_cuts_never_change_the_ids(encoding, size):
    for text in ["it's  we'll\n\n  x 12ab!? \t\r\n z", "a  b  c\x1c d \x85 e", prose(3, 300)]:
        parts = list(byte_bpe.pieces(text, size))
        assert "".join(parts) == text
        assert sum((encoding.encode_ordinary(p) for p in parts), []) == encoding.encode_ordinary(text)


def test_empty_table(spark):
    encode, _ = byte_bpe.codec(spark, default_rank_path())
    assert documents(spark, []).select(encode("text")).agg(F.count("*")).first()[0] == 0
