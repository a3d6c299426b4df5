"""Test chunking against a byte-by-byte gear hash, and containment against a set-based reference."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditcue.llm.fingerprints import (
    Chunker,
    containment,
    gear_hashes,
    with_fingerprints,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    generate_text,
    create_texts_df,
)
from tests.support import create_df

GEAR_TABLE = [int(gear_hashes(bytes([byte]))[0]) for byte in range(256)]


def compute_expected_chunks(text: bytes, chunker=Chunker()) -> list[bytes]:
    chunks = []
    start = 0
    rolling_hash = 0
    threshold = 2**16 // chunker.usual
    for end, byte in enumerate(text, start=1):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        size = end - start
        is_boundary = rolling_hash < (
            threshold // 4 if size < chunker.usual else threshold * 4
        )
        if (
            size >= chunker.smallest
            and is_boundary
            or size == chunker.largest
            or end == len(text)
        ):
            chunks.append(text[start:end])
            start, rolling_hash = end, 0
    return chunks


def compute_containment(spark, pairs):
    df = create_df(spark, "a string, b string", pairs)
    for name in df.columns:
        df = with_fingerprints(df, text_column=name, output_column=name)
    return [score for (score,) in df.select(containment("a", "b")).collect()]


@given(
    st.lists(
        st.binary(max_size=700)
        | st.integers(0, 99).map(lambda n: generate_text(n, n).encode())
    )
)
def test_batch_chunking_matches_per_text_reference(batch):
    batch = [*batch, b"a" * 600]
    assert Chunker().split(batch) == [compute_expected_chunks(text) for text in batch]


def test_containment_is_fraction_of_bytes_in_shared_chunks(spark):
    pairs = [
        (
            generate_text(1, 300) + generate_text(2, 100),
            generate_text(3, 50) + generate_text(1, 300),
        ),
        ("x" * 999, "x" * 600),
    ]
    expected = []
    for pair in pairs:
        a, b = (set(compute_expected_chunks(text.encode())) for text in pair)
        expected.append(sum(map(len, a & b)) / sum(map(len, a)))
    assert compute_containment(spark, pairs) == pytest.approx(expected)


def test_containment_detects_shifted_substring(spark):
    text = generate_text(1, 1_000)
    longer_text = f"é{generate_text(2, 1_000)} {text} {generate_text(3, 1_000)}"
    pairs = [
        (text, longer_text),
        (longer_text, text),
        (text, generate_text(4, 1_000)),
        (LONG_TEXT, LONG_TEXT[1:]),
    ]
    assert compute_containment(spark, pairs) == pytest.approx(
        [1, 1 / 3, 0, 1], abs=0.06
    )


def test_empty_text_matches_only_empty_text(spark):
    assert compute_containment(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_handles_edge_cases(spark):
    result_df = with_fingerprints(create_texts_df(spark, EDGE_CASE_TEXTS))
    assert_columns_preserved(result_df, ["fingerprint"])
    for row in result_df.collect():
        assert len(row.fingerprint) == len(
            set(compute_expected_chunks((row.text or "").encode()))
        )
    assert result_df.where("doc_id = 5").select("fingerprint").distinct().count() == 1
    assert with_fingerprints(create_texts_df(spark, [])).count() == 0
