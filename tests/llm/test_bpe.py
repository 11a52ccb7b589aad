import base64
import random
from functools import cache

import pytest
import tiktoken
from pyspark.sql.functions import lit

from barflow.llm.bpe import SPLIT_PATTERN, Tokenizer, decode_tokens, encode_texts
from barflow.llm.jobs import RANK_FILE
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_DOCS, sort_rows, collect_sorted_rows


@cache
def whole_text_encoding():
    lines = map(bytes.split, Tokenizer.from_file(RANK_FILE).ranks.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("part_chars", [1, 4, 32_768])
def test_chunked_encoding_matches_tiktoken_and_round_trips(spark, part_chars):
    rng = random.Random(10)
    fragments = [
        *" \n\t\r \x1c\x85'_.!½²é😀漢。",
        "  ",
        "é",
        "'ll",
        "'s",
        "word",
        " 12",
        "<|endoftext|>",
    ]
    rows = [
        *((index, "".join(rng.choices(fragments, k=60))) for index in range(500)),
        *EDGE_CASE_DOCS,
    ]
    tokenizer = Tokenizer.from_file(RANK_FILE, part_chars=part_chars)
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumn("token_ids", lit("x"))
    actual = collect_sorted_rows(
        decode_tokens(encode_texts(docs, tokenizer), tokenizer),
        "doc_id",
        "decoded",
        "token_ids",
    )
    encode = whole_text_encoding().encode_ordinary
    assert actual == sort_rows(
        (doc_id, (text or "").encode(), encode(text or "")) for doc_id, text in rows
    )


def test_encodes_whitespace_run_exceeding_regex_limit(spark):
    tokenizer = Tokenizer.from_file(RANK_FILE)
    text = "a" + " " * 1_200_000 + "b"
    (row,) = decode_tokens(
        encode_texts(spark.createDataFrame([(1, text)], DOCS_SCHEMA), tokenizer),
        tokenizer,
    ).collect()
    assert row.decoded == text.encode() and row.token_ids[
        -1:
    ] == whole_text_encoding().encode_ordinary(" b")


def test_decoding_returns_raw_bytes_and_null_for_unknown_ids(spark):
    partial_char_token = whole_text_encoding().encode_ordinary("😀")[0]
    rows = enumerate([[partial_char_token], None, [], [None], [60_000], [-1]])
    tokens_df = spark.createDataFrame(rows, "id long, token_ids array<int>")
    decoded = [
        value
        for _, value in collect_sorted_rows(
            decode_tokens(tokens_df, Tokenizer.from_file(RANK_FILE)), "id", "decoded"
        )
    ]
    assert decoded == ["😀".encode()[:3], b"", b"", b"", None, None]
