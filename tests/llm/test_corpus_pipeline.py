from collections import Counter

import corpus_pipeline
from tests.llm.samples import (
    assert_extra_columns_unchanged,
    create_df_with_extra_columns,
    read_rows,
)
from tillstream.llm.piece_model import PieceModel
from tillstream.llm.secret_scan import find_secrets

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_all_stages(spark, data_root):
    data_dir = data_root / "sf0.01"
    tokenizer = PieceModel.load().processor
    actual = corpus_pipeline.run(spark, str(data_dir)).collect()
    doc_counts = Counter(row.doc_id for row in actual)

    assert not any(
        doc_counts[row["doc_id"]]
        for row in read_rows(data_dir, "labels")
        if row["quality"] == 0
    )
    assert len({row.text for row in actual}) == len(doc_counts) > 400
    assert (
        any("[SECRET]" in row.text for row in actual) and max(doc_counts.values()) == 3
    )
    for row in actual:
        assert not find_secrets(row.text) and row.n_chars == len(row.text)
        assert row.token_ids == tokenizer.encode(row.text) and row.n_tokens == len(
            row.token_ids
        )


def test_every_stage_handles_edge_case_rows_and_preserves_columns(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = [tuple(row.values()) for row in read_rows(data_dir, "documents")[:20]]
    rows += [
        rows[0],
        (None,) * 5,
        (900, "", None, None, None),
        (None, rows[1][1] * 50, "en", "s", 1),
    ]
    docs_df = create_df_with_extra_columns(spark, rows, DOCUMENTS_SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, str(data_dir))
        assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        assert (len(result_df.columns) == len(docs_df.columns)) == (name != "tokens")
        output_rows = result_df.collect()
        assert output_rows
        assert_extra_columns_unchanged(output_rows)
