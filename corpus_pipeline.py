"""Build a tokenized training mix from raw documents: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and all but
the last preserve the input columns. Extra columns pass through regardless of name, and empty input
produces empty output. Run with ``spark-submit corpus_pipeline.py <corpus dir> <output dir>``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillstream.llm.datasets import read_table
from tillstream.llm.frames import materialize_df
from tillstream.llm.mixing import assign_cyclic_weights, mix_documents
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.piece_model import PieceModel
from tillstream.llm.pieces import encode_pieces
from tillstream.llm.quality import drop_low_quality
from tillstream.llm.queries import SOURCE_WEIGHTS
from tillstream.llm.secret_scan import redact_secrets
from tillstream.session import build_session
from tillstream.sources.scratch import freeing_scratch, scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality. Null and blank texts are dropped."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Duplicate rows count once. Rows with no words or a null id never match others and are kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) whole documents to match source weights of 1, 2, 3.

    Upsampled documents keep their ids. A null source is treated as a separate source, and
    documents with no words are excluded.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens`` in every row. A null text has no tokens."""
    encoded_df = encode_pieces(docs, PieceModel.load())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared scratch storage, so losing an executor only
    recomputes part of one stage. A stage's temporary files and its materialized input are deleted
    as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with freeing_scratch():
            docs = materialize_df(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    with freeing_scratch():
        run(build_session(), corpus).write.parquet(output)
