"""Test the byte-pair codec for round trips and parity with the tokenizers library."""

import json
import os
import random
import string
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditcue.llm import bpe
from creditcue.llm.bpe import ID_TYPE, BytePairCodec, decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    create_texts_df,
)
from tests.support import assert_same_rows, create_df

TEXT_FRAGMENTS = [
    *"aA '.1٣½Σİßé\u0301\u0323雾😀\0\t\n\x1c\x85\xa0\u2028\u3000",
    "'ll",
    "'S",
    "aaa",
    "ing",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "\u1100\u1161",
]


def load(filename):
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    return BytePairCodec.from_file(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request):
    return load(request.param)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_encode_and_decode_match_reference(codecs, batch):
    codec, reference = codecs
    expected = [reference.encode(text, add_special_tokens=False).ids for text in batch]
    actual = codec.encode(batch)
    assert [ids.tolist() for ids in actual] == expected
    assert codec.decode(actual) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_handles_edge_cases_and_very_long_words(spark, codecs):
    codec, reference = codecs
    rows = [
        *EDGE_CASE_TEXTS,
        (8, "a" * 100_001),
        (9, "".join(filter(str.isalpha, generate_text(1, 3_000)))),
    ]
    encoded_df = encode_texts(create_texts_df(spark, rows), codec, decode=True)
    assert_columns_preserved(encoded_df, ["n_tokens", "token_ids", "decoded"])
    actual = encoded_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(
            row.token_ids, ID_TYPE
        ).tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
    assert encode_texts(create_texts_df(spark, []), codec).count() == 0


@pytest.mark.parametrize(
    "pieces",
    [
        list(string.ascii_lowercase),
        list("雾区的一是在人éжあ"),
        "inter national ization the re sponsibilities s ing".split(),
        ["a", "a" * 7, "a" * 301, "o" * 500, "ha" * 150, "h", "in", "t"],
        ["!", "." * 333, "-" * 700, "=" * 65, "_" * 129, "😂" * 50, "*"],
    ],
)
def test_long_word_encoding_matches_reference(codecs, pieces):
    (codec, reference), rng = codecs, random.Random(0)
    words = ["".join(rng.choices(pieces, k=rng.randint(1, 400))) for _ in range(12)]
    expected = [reference.encode(word, add_special_tokens=False).ids for word in words]
    assert [ids.tolist() for ids in codec.encode(words)] == expected


def test_merge_steps_scale_sublinearly_with_word_length(codecs):
    def count_merge_steps(length):
        word = "".join(random.Random(0).choices(string.ascii_lowercase, k=length))
        with patch.object(bpe, "_without_overlaps", wraps=bpe._without_overlaps) as spy:
            codecs[0].encode([word])
        return spy.call_count

    assert count_merge_steps(60_000) < 1.5 * count_merge_steps(3_000)


def test_byte_level_encoding_round_trips(spark):
    codec, _ = load("byte_bpe_50k.json")
    decoded_df = decode_ids(
        encode_texts(create_texts_df(spark, EDGE_CASE_TEXTS), codec), codec
    )
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"),
        [(n, t or "") for n, t in EDGE_CASE_TEXTS],
    )

    ids_with_unknown = np.array([2**32 - 1, 64, 60_000, 65], ID_TYPE).tobytes()
    df = create_df(
        spark,
        "token_ids binary",
        [(ids_with_unknown,), (None,), (ids_with_unknown[4:8],)],
    )
    assert [row.decoded for row in decode_ids(df, codec).collect()] == ["ab", "", "a"]


def test_rejects_unsupported_tokenizer():
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_bytes()
    )
    with pytest.raises(ValueError, match="normalizer"):
        BytePairCodec(spec | {"normalizer": {"type": "StripAccents"}})
