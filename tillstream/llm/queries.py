"""Queries that run each operator with production settings on a full table of a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    nullif,
    sha2,
    size,
    transform,
)

from tillstream.llm.chats import format_chats
from tillstream.llm.datasets import read_table
from tillstream.llm.frames import text_of
from tillstream.llm.mixing import assign_cyclic_weights, plan_mix
from tillstream.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tillstream.llm.neighbours import PermutationIndex
from tillstream.llm.piece_model import PieceModel
from tillstream.llm.pieces import encode_pieces
from tillstream.llm.quality import classify_quality
from tillstream.llm.secret_scan import PATTERNS, scan_secrets
from tillstream.llm.toxicity import learn_insults, score_toxicity
from tillstream.llm.warc_reader import RECORD_TOO_LARGE_ERROR, read_warc
from tillstream.llm.warc_writer import write_warc
from tillstream.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, PieceModel.load(), decoded_as="decoded").select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_of("text")).alias("round_trips"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words=2))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and whether resampling keeps it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels).select("doc_id", "log_weight", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scored_df = score_toxicity(docs, learn_insults(docs, labels.filter(~is_held_out)))
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "clauses"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the unencoded ones."""

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    def count_plaintext(kind: str) -> Column:
        return size(F.filter(plaintext_findings, lambda f: f["kind"] == kind)).cast(
            "bigint"
        )

    plaintext_findings = F.filter(
        "secrets", lambda finding: size(finding["encodings"]) == 0
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_plaintext(kind).alias(f"n_{kind}") for kind in PATTERNS],
        sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix with cyclic source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).taken()


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each maximal conversation as ChatML, with the spans of the assistant responses."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, then read them back and return each record's metadata."""
    archive_uri = scratch_folder(spark, "warc").uri
    write_warc(read_table(spark, data_dir, "pages"), archive_uri)
    # Payloads are not returned, so one that is too large for a row is not an error here.
    error = nullif("error", lit(RECORD_TOO_LARGE_ERROR)).alias("error")
    return read_warc(spark, archive_uri).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", error
    )
