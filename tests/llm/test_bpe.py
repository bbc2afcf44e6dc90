"""Tests for BPE, using the `tokenizers` library as the reference implementation."""

from __future__ import annotations

import hashlib
import os
import random
import string

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_doc_order,
    generate_overlapping_texts,
    table,
)
from tillbook.llm import bpe, queries


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return queries.read_vocabulary()


def assert_round_trip(spark, texts, vocabulary, library):
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, texts), vocabulary), vocabulary
    )
    non_null_texts = [text or "" for text in texts]
    expected = library.encode_batch(non_null_texts, add_special_tokens=False)
    actual = collect_in_doc_order(decoded, "token_ids", "text")
    assert [
        text
        for text, row, ref in zip(non_null_texts, actual, expected)
        if row != (ref.ids, text)
    ] == []


def test_token_ids_match_reference_and_round_trip(spark, vocabulary, library):
    rng = random.Random(3)
    parts = [
        *"aeinst'.-_=0 \n\t\r\x1c\x85\xa0é日🙂",
        "'s",
        "'LL",
        "  ",
        "<|endoftext|>",
        "<|end",
    ]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 80))) for _ in range(400)
    ]
    runs = [char * count for char in "a=.0 \n" for count in (2, 3, 5, 17, 64, 131)]
    long_word = "".join(rng.choices("etaoinshr", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *runs,
        long_word,
        " ".join(generate_overlapping_texts(4, 500, 20)),
    ]
    assert_round_trip(spark, texts, vocabulary, library)


def test_merges_in_long_words_and_repeated_runs_match_reference(
    spark, vocabulary, library
):
    rng = random.Random(5)
    alphabets = (
        "aeinst",
        "=-_.*#",
        "019",
        " \n",
        "ÃÂ",
        "日本語の",
        ("ab", "an", "a", "ÃÂ"),
    )
    texts = [
        "".join(
            rng.choice(alphabet) * rng.choice([1, 1, 2, 3, 130, 701]) for _ in range(40)
        )
        for alphabet in 10 * alphabets
    ]
    long_word = "".join(rng.choices(string.ascii_lowercase, k=200_000))
    assert_round_trip(spark, [*texts, long_word], vocabulary, library)


def test_pretokenization_matches_reference_for_every_character(
    spark, vocabulary, library
):
    characters = [chr(code) for code in range(0x34000) if not 0xD800 <= code <= 0xDFFF]
    samples = [f"{character}'s 1{character}\n\n" for character in characters]
    texts = ["".join(samples[i : i + 64]) for i in range(0, len(samples), 64)]
    assert_round_trip(spark, texts, vocabulary, library)


def test_report_digests_match_reference(spark, sample_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_in_doc_order(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    encodings = library.encode_batch(
        [text for (text,) in texts], add_special_tokens=False
    )
    report = queries.document_tokens(spark, sample_dir)
    assert collect_in_doc_order(report, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, False)))
        for ids in (encoding.ids for encoding in encodings)
    ]


def test_decoding_invalid_ids_matches_reference(spark, vocabulary, library):
    invalid_ids = [[447], [447, 247, 447], [127, 50256, 102], [10**6, 64]]
    id_lists = [*invalid_ids, None, [None, -1, 64]]
    df = table(spark, enumerate(id_lists), "doc_id int, token_ids array<int>")
    expected = [*library.decode_batch(invalid_ids, skip_special_tokens=False), "", "a"]
    assert collect_in_doc_order(bpe.decode(df, vocabulary), "text") == [
        (text,) for text in expected
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        queries.read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
