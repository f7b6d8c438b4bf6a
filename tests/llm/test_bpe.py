import os
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    extra_columns_preserved,
    random_text,
    add_extra_columns,
)
from tests.records import frame
from tillworks.llm.bpe import BytePairTokenizer

# Covers contractions, whitespace variants, multiple scripts, recently added Unicode letters, and the special token.
TEXT_FRAGMENTS = [
    *"'s 't 're 've 'm 'll 'd 'S ' '' l r e s a Z the ing 1 2024 ² ! ^ ... <| |> <|endoftext|> <|endoftext".split(),
    *"    \n\n\t\r\x0b\x1c\x00\x7f\x85\xa0\xad\u2003\u200b\u2028\u3000\u0301\ufeff",
    *"éßж名ก\U0001f600\u1c89\U00010940\U000323b0\U0010ffff",
]


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(spark, path):
    return BytePairTokenizer(spark, path)


def test_encode_matches_tokenizers_library_and_round_trips(spark, tokenizer, path):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(8000)
    ]
    texts += ["<|endof", "text|>", "it'", "s", "a ", "b", None, "", "same", "same"]
    texts += ["a" * 50_001, " " * 5000 + "x", "ab" * 9000, random_text(rng, 400_000)]
    docs = add_extra_columns(
        documents(spark, enumerate(texts)), "fragments"
    ).withColumn("ids", tokenizer.encode("text"))
    rows = sorted(docs.withColumn("decoded", tokenizer.decode("ids")).collect())
    expected = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [
        row.text
        for row, encoding in zip(rows, expected, strict=True)
        if row.ids != encoding.ids
    ] == []
    assert all(
        row.decoded == (row.text or "") for row in rows
    ) and extra_columns_preserved(rows, "fragments")


def test_decode_matches_tokenizers_library_for_arbitrary_ids(spark, tokenizer, path):
    rng = Random(2)
    id_lists = [
        rng.choices([*range(94, 256), 262, 50_256, 50_257, 99_999], k=rng.randrange(6))
        for _ in range(2000)
    ]
    edge_cases = [None, [None, -1, 64]]
    ids_df = frame(
        spark, enumerate(id_lists + edge_cases), "number int, ids array<int>"
    )
    decoded = [
        text
        for _, text in sorted(
            ids_df.select("number", tokenizer.decode("ids")).collect()
        )
    ]
    assert decoded == [
        *Tokenizer.from_file(str(path)).decode_batch(
            id_lists, skip_special_tokens=False
        ),
        "",
        "a",
    ]


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, tokenizer, rows):
    encoded_df = documents(spark, rows).select(tokenizer.encode("text").alias("ids"))
    assert encoded_df.select("ids", tokenizer.decode("ids")).collect() == [
        ([], "")
    ] * len(rows)


def test_rejects_non_byte_level_tokenizer(spark, path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, path.with_name("word_bpe_49k.json"))
