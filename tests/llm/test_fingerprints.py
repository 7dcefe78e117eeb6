import pytest

from tests.llm.samples import (
    assert_extra_columns_unchanged,
    create_df_with_extra_columns,
    generate_text,
)
from tillstream.llm.fingerprints import (
    fingerprint_similarity,
    lempel_ziv_phrases,
    phrase_fingerprint,
    with_fingerprints,
)


def test_lempel_ziv_extracts_shortest_unseen_phrases():
    assert lempel_ziv_phrases("aababcé😀aba") == {"a", "ab", "abc", "é", "😀", "aba"}


def test_fingerprint_similarity_approximates_phrase_set_jaccard(spark):
    text = generate_text(1, 2000)
    long_text = generate_text(2, 100_000)
    pairs = [
        (text, text),
        (text, text[:9000] + generate_text(3, 600)),
        (text, generate_text(4, 2000)),
        (text, text.upper()),
        (long_text, long_text[:-200_000] + generate_text(5, 30_000)),
        ("short one", "short two"),
        ("", "something"),
        ("", None),
    ]
    similarity = fingerprint_similarity(
        phrase_fingerprint("a"), phrase_fingerprint("b")
    )
    for a, b, actual in (
        create_df_with_extra_columns(spark, pairs, "a string, b string")
        .select("a", "b", similarity)
        .collect()
    ):
        phrases_a = lempel_ziv_phrases(a or "")
        phrases_b = lempel_ziv_phrases(b or "")
        expected = (
            len(phrases_a & phrases_b) / len(phrases_a | phrases_b)
            if phrases_a | phrases_b
            else 1.0
        )
        assert actual == pytest.approx(
            expected,
            abs=(
                0.1
                if len(phrases_a | phrases_b) > 256 and phrases_a != phrases_b
                else 1e-12
            ),
        )


def test_with_fingerprints_adds_column_and_preserves_rows(spark):
    actual = with_fingerprints(
        create_df_with_extra_columns(
            spark, [(1, "twice"), (1, "twice"), (None, None), (2, "")]
        )
    ).collect()
    assert actual[0].fingerprint == actual[1].fingerprint != ""
    assert actual[2].fingerprint == actual[3].fingerprint == ""
    assert_extra_columns_unchanged(actual)
    assert with_fingerprints(create_df_with_extra_columns(spark, [])).collect() == []
