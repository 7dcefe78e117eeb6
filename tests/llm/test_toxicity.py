"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import pytest

from tests.llm.samples import (
    assert_extra_columns_unchanged,
    create_df_with_extra_columns,
    generate_text,
    read_rows,
)
from tillstream.llm import queries
from tillstream.llm.abuse_grammar import ClauseMatcher
from tillstream.llm.toxicity import SEED_LEXICON, learn_insults, score_toxicity
from tillstream.llm.transducers import Arc, Transducer

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "clause, pattern, evidence",
    [
        ("You are an idiot", "insult", [6.5]),
        ("you're such a stupid IDIOT", "insult", [5.2, 6.5]),
        ("some idiot parked here", "insult", [6.5 * 0.9]),
        ("You aren't an idiot", "insult", [6.5 * 0.15]),
        ("not today, you idiot", "insult", [6.5]),
        ("She said you are an idiot", "insult", [6.5 * 0.4]),
        ('the word "idiot" is rude', "insult", [6.5 * 0.9 * 0.4]),
        ("I'll kill you", "threat", [7.0]),
        ("Ich werde dich töten", "threat", [7.0]),
        ("I will never hurt you", "threat", [7.0 * 0.15]),
        ("He wrote that he will kill them", "threat", [7.0 * 0.4]),
        ("kill the process", "threat", [7.0 * 0.03]),
    ],
)
def test_clause_evidence_is_weighted_by_grammatical_context(clause, pattern, evidence):
    matches = list(ClauseMatcher(SEED_LEXICON).matches(f"Fine. {clause}! Fine."))
    assert {(m.start, m.end, m.pattern) for m in matches} == {
        (5, 6 + len(clause), pattern)
    }
    assert [match.evidence for match in matches] == pytest.approx(evidence)


def test_compose_chains_transducers():
    first = Transducer.of(
        [0], [0], [Arc(0, "a", "x", 0, 0.5), Arc(0, "b", "y", 0, 0.4)]
    )
    second = Transducer.of([0], [1], [Arc(0, "x", "x", 0), Arc(0, "y", "y", 1, 0.5)])
    substitutions = first.compose(second).best_substitutions("aa", {0: "b", 1: "b"})
    assert list(substitutions) == [(1, 0.5 * 0.4 * 0.5, (0, 1))]


def test_held_out_predictions_match_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    # Low-quality sample documents can still be labeled toxic when none of the original text remains.
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(data_dir, "labels")
        if row["quality"]
    }
    scored = queries.toxicity_scores(spark, str(data_dir)).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in scored if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert false_neg <= 0.03 * true_pos and false_pos <= 0.03 * true_pos


def test_learns_insults_but_ignores_words_shared_by_duplicates(spark):
    clean = [(n, generate_text(n, 40)) for n in range(200)]
    toxic = [
        (200 + n, f"{generate_text(200 + n, 40)} zorgl{'aeiou'[n % 5]}")
        for n in range(12)
    ]
    duplicates = [
        (300 + n, f"{generate_text(300, 40)} bystander idiot") for n in range(12)
    ]
    labels = [(n, int(n >= 200)) for n, _ in clean + toxic + duplicates] + [
        (None, 1),
        (0, None),
        (1, 0),
    ]
    docs_df = create_df_with_extra_columns(
        spark, clean + toxic + duplicates + [(2, None), (None, "zorgla")]
    )
    lexicon = learn_insults(
        docs_df, create_df_with_extra_columns(spark, labels, LABELS_SCHEMA)
    )
    assert {term[:4] for term in lexicon.keys() - SEED_LEXICON.keys()} <= {
        "zorg",
        "idio",
    }
    unseen_df = create_df_with_extra_columns(
        spark, [(1, "such a zorgly thing"), (2, "a bystander")]
    )
    assert [row.predicted for row in score_toxicity(unseen_df, lexicon).collect()] == [
        1,
        0,
    ]


def test_scores_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "you moron"),
        (3, "kill the process. " * 5000),
        *[(4, "take out the trash")] * 2,
    ]
    actual = score_toxicity(
        create_df_with_extra_columns(
            spark, [*rows, (5, generate_text(1, 100_000) + " you moron")]
        )
    ).collect()
    assert [row.predicted for row in actual] == [0, 0, 1, 0, 0, 0, 1]
    assert actual[0].score == actual[1].score == pytest.approx(0.018, abs=1e-4)
    assert_extra_columns_unchanged(actual)


def test_empty_input_returns_seed_lexicon_and_no_scores(spark):
    assert (
        learn_insults(
            create_df_with_extra_columns(spark, []),
            create_df_with_extra_columns(spark, [], LABELS_SCHEMA),
        )
        == SEED_LEXICON
    )
    assert score_toxicity(create_df_with_extra_columns(spark, [])).collect() == []
