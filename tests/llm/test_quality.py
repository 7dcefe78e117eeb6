import math

from pyspark.sql.functions import col

from tests.llm.samples import (
    assert_extra_columns_unchanged,
    create_df_with_extra_columns,
    generate_text,
    read_rows,
)
from tillstream.llm.datasets import read_table
from tillstream.llm.quality import ResamplingConfig, classify_quality, drop_low_quality

LABELS_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(text: str) -> str:
    """Simulate low-quality text by uppercasing it and inserting exclamation marks."""
    return text.upper().replace(" ", "!!! ")


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_df, labels_df = (
        read_table(spark, str(data_dir), name) for name in ("documents", "labels")
    )
    predictions_df = classify_quality(docs_df, labels_df.filter(col("doc_id") % 2 == 0))
    predictions = dict(predictions_df.select("doc_id", "kept").collect())
    held_out = [row for row in read_rows(data_dir, "labels") if row["doc_id"] % 2]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in held_out
    ) >= 0.98 * len(held_out)


def test_classifies_edge_case_rows_as_documented(spark):
    rows = [
        (
            n,
            (
                make_low_quality_text(generate_text(n, 80))
                if n % 4 == 0
                else generate_text(n, 80)
            ),
        )
        for n in range(80)
    ]
    edge_cases = [
        (100, None),
        (101, " "),
        (102, generate_text(0, 100_000)),
        (None, generate_text(1, 50)),
        rows[1],
        rows[4],
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(40)] + [
        (None, 1),
        (41, None),
        (1, 1),
        (999, 0),
    ]
    actual = classify_quality(
        create_df_with_extra_columns(spark, rows + edge_cases),
        create_df_with_extra_columns(spark, labels, LABELS_SCHEMA),
    ).collect()

    assert len(actual) == len(rows + edge_cases)
    assert {row.doc_id for row in actual if not row.kept} == {
        *range(0, 80, 4),
        100,
        101,
    }
    assert {row.doc_id for row in actual if row.log_weight is None} == {100, 101}
    assert_extra_columns_unchanged(actual)


def test_equal_weights_produce_uniform_sample_of_requested_size(spark):
    docs_df = create_df_with_extra_columns(
        spark, [(n, "same words") for n in range(2000)]
    )
    empty_labels_df = create_df_with_extra_columns(spark, [], LABELS_SCHEMA)
    first_sample, second_sample = (
        {
            row.doc_id
            for row in drop_low_quality(
                docs_df, empty_labels_df, ResamplingConfig(500, seed=seed)
            ).collect()
        }
        for seed in (0, 1)
    )
    assert len(first_sample) == len(second_sample) == 500
    assert math.isclose(len(first_sample & second_sample), 125, abs_tol=40)
    assert drop_low_quality(docs_df, empty_labels_df).count() == 2000


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            create_df_with_extra_columns(spark, []),
            create_df_with_extra_columns(spark, [(1, 1)], LABELS_SCHEMA),
        ).collect()
        == []
    )
