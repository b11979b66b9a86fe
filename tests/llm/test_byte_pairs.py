"""Byte-pair encoding against the tokenizer library itself."""

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from farebox.llm import byte_pairs
from farebox.llm.text import flat

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_pieces_and_ids_equal_the_library_on_random_texts(ranks, library):
    rng, known = random.Random(3), byte_pairs.Vocabulary(ranks)
    parts = [*"''''  \n\tstrevldmaé1२!.\x1c\x85　漢😀", "'re", "'ll", " '", "don't"]
    for _ in range(1500):  # made-up texts, side by side in one block
        texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(90 if rng.random() < 0.1 else 20))) for _ in range(rng.randrange(1, 9))]
        ids, before = known.encode(*flat(pa.array(texts)))
        assert [ids[a:b].tolist() for a, b in zip(before, before[1:])] == [library.encode_ordinary(t) for t in texts]


def test_documents_come_back_from_their_ids(spark, ranks, library, monkeypatch):
    texts = [None, "", " ", "It's  fine.\n\nWe'll see 12 ünï 漢字", "a" * 70_000 + " b" * 70_000, "<|endoftext|>", "It's  fine.\n\nWe'll see 12 ünï 漢字"]
    rows = [(i, t, "clash", [1]) for i, t in enumerate(texts)] + [(None, "no id", "clash", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, offsets array<int>").repartition(2)
    decoded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    for row in decoded.collect():
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and row.decoded.decode() == text
        tokens = library.decode_tokens_bytes(row.ids)
        assert all(text.encode()[at : at + len(token)] == token for at, token in zip(row.offsets, tokens, strict=True))
    report = {r.doc_id: r for r in byte_pairs.encoding_report(decoded).collect()}
    ids = library.encode_ordinary(texts[3])
    assert report[3].n_tokens == len(ids) and report[3].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert report[3].decoded_sha256 == hashlib.sha256(texts[3].encode()).hexdigest()
    assert report[0].n_tokens == 0 and report[0].ids_sha256 == report[0].decoded_sha256 == hashlib.sha256().hexdigest()
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), ranks), ranks).count() == 0


def test_bytes_that_are_not_text_become_replacement_characters(spark, ranks):
    docs = spark.sql("SELECT 1 AS doc_id, CAST(x'61FF62' AS STRING) AS text")
    assert byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).first().decoded.decode() == "a�b"
