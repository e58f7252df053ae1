import random
import struct

import duckdb
import pyarrow as pa
import pytest
import tiktoken

from cardwatch.llm import bpe
from tests.llm.support import generate_text, table

TEXTS = [
    "Hello, world! It's 2024; we'll see 'em.",
    "",
    None,
    "  two spaces \n\n\t and a tail  ",
    "a   b\x1c\x85  　c\x00",
    "Привет, 世界 😀👩‍👩‍👧 é é <|endoftext|>",
    "aaaaaaa "
    + "=" * 255
    + " "
    + "a" * 50_001
    + " " * 3000
    + generate_text(1, 2000).replace(" ", "").replace("\n", ""),
    generate_text(2, 20_000),
]
ROWS = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture
def codec(vocabulary):
    with duckdb.connect(config=bpe.DATABASE_SETTINGS) as connection:
        yield bpe.Codec(connection, vocabulary)


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, vocabulary, expected_ids
):
    encoded_df = bpe.encode(table(spark, ROWS), vocabulary)
    assert encoded_df.collect() == [
        (doc_id, len(expected_ids(text)), expected_ids(text)) for doc_id, text in ROWS
    ]
    assert bpe.decode(encoded_df, vocabulary).collect() == [
        (doc_id, (text or "").encode()) for doc_id, text in ROWS
    ]


def test_round_trip_packs_token_ids(spark, vocabulary, expected_ids):
    for row, (doc_id, text) in zip(
        bpe.round_trip(table(spark, ROWS[:6]), vocabulary).collect(),
        ROWS[:6],
        strict=True,
    ):
        ids = expected_ids(text)
        assert row == (
            doc_id,
            struct.pack(f"<{len(ids)}I", *ids),
            (text or "").encode(),
        )


def test_random_texts_match_tiktoken_under_word_cache_eviction(
    codec, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    for _ in range(5):
        texts = [
            "".join(rng.choices("aaeesltr'  \n\t.1é世 ", k=rng.randrange(40)))
            for _ in range(300)
        ]
        assert codec.encode(pa.array(texts)).to_pylist() == list(
            map(expected_ids, texts)
        )


def test_codec_handles_batches_without_tokens_and_rejects_unknown_ids(codec):
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(pa.array([[10**6]]))


def test_handles_empty_input(spark, vocabulary):
    assert bpe.encode(table(spark, []), vocabulary).collect() == []
