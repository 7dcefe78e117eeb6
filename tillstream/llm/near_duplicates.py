"""Near-duplicate detection with SetSketch LSH, likelihood estimation and exact verification.

No step enumerates all pairs in a group, and no task receives more than two blocks of a group:

1. Deduplicate documents with identical shingle sets, then hash the rest into LSH buckets by band.
2. Assign each document to a block of its most frequent bucket leader. Compare each block exactly,
   together with its leader, which connects a cluster of duplicates in linear time.
3. Split buckets that still span several components into tiles, and use the sketches to select the
   candidate documents for each pair of blocks. Compare those exactly as well.
4. In dense buckets with many unconnected members, such as templated text, the tile count would grow
   quadratically. Re-bucket these documents by their rarest shingles and repeat steps 2 and 3.

Each exact comparison emits a spanning forest instead of all its edges.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    mode,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillstream.llm.batches import map_texts
from tillstream.llm.frames import (
    build_bitmap_filter,
    materialize_and_clean_up,
    text_of,
    materialize_df,
)
from tillstream.llm.rare_shingles import build_rare_shingle_postings
from tillstream.llm.set_sketch import REGISTER_DTYPE, compare_sketches, sketch_sets
from tillstream.llm.shingles import hash_shingles, intersection_sizes, shingle_set
from tillstream.operators.components import connected_components

_SKETCH_SCHEMA = "struct<set_key: binary, n_shingles: bigint, registers: binary>"
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH banding and block sizes for near-duplicate detection.

    With 42 bands of 6 registers, LSH misses a pair with probability 3e-6 at similarity 0.8 and
    2e-9 at 0.85. A lower threshold needs shorter or more bands. The block sizes bound the work
    per task and never change the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_registers: int = 6
    block_documents: int = 512
    block_bytes: int = 2 * 1024 * 1024

    @property
    def least(self) -> Fraction:
        """The decimal threshold as a fraction, for exact comparisons."""
        return Fraction(str(self.threshold)).limit_denominator()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per ``(doc_id, text)`` row.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null texts and texts without words match nothing. Neither do rows with a null id, which are kept
    and have no component. Rows that share an id count as one document with the matches of all their
    texts. Texts are never truncated. Other columns are ignored; empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_of("text").alias("text"))
    return materialize_and_clean_up(
        lambda: _compute_clusters(texts, config), docs.sparkSession
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` keeps, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, config).filter(~col("kept")).select("doc_id")
    )
    retained_docs = docs.join(materialize_df(duplicate_ids), "doc_id", "left_anti")
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _compute_clusters(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = materialize_df(_compute_sketches(texts, config))
    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    representative = F.min(
        struct("doc_id", "n_bytes", "n_shingles", "registers")
    ).alias("first")
    unique_sketches = materialize_df(
        valid_sketches.groupBy("set_key")
        .agg(representative)
        .select("set_key", "first.*")
    )
    exact_matches = valid_sketches.join(
        unique_sketches.select("set_key", col("doc_id").alias("label")), "set_key"
    )

    edges = exact_matches.select("doc_id", "label").union(
        _find_similarity_edges(unique_sketches, texts, config)
    )
    return sketches.join(_find_connected_components(edges), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("label", "doc_id").alias("component_id"),
        isnull("label").alias("kept"),
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[tuple]:
        shingle_hashes = hash_shingles(batch, config.shingle_words)
        sketches = sketch_sets(shingle_hashes, config.bands * config.band_registers)
        return [
            (xxhash.xxh3_128_digest(hashes.tobytes()), len(hashes), registers.tobytes())
            for hashes, registers in zip(shingle_hashes, sketches, strict=True)
        ]

    sketches = texts.withColumn(
        "sketch", map_texts(sketch_batch, col("text"), _SKETCH_SCHEMA)
    )
    return sketches.select("doc_id", octet_length("text").alias("n_bytes"), "sketch.*")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label``, its component's smallest id, where the two differ."""
    return connected_components(edges.toDF("a", "b")).toDF("doc_id", "label")


def _find_similarity_edges(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified ``(doc_id, label)`` edges with the same components as the full graph."""
    postings = materialize_df(
        _find_shared_buckets(
            _explode_lsh_bands(sketches, config), F.min("doc_id")
        ).drop("members")
    )
    doc_leaders = postings.groupBy("doc_id").agg(mode("leader", True).alias("leader"))
    assignments = materialize_df(_assign_blocks(sketches, doc_leaders, config))
    prefiltered_texts = texts.filter(build_bitmap_filter(assignments, "doc_id"))
    candidate_texts = materialize_df(
        prefiltered_texts.join(assignments, "doc_id", "left_semi").distinct()
    )

    components = _find_connected_components(
        _find_edges_within_blocks(assignments, candidate_texts, config)
    )
    labelled_docs = materialize_df(_with_component_labels(assignments, components))
    unresolved_buckets = materialize_df(
        _find_unresolved_buckets(postings, labelled_docs, config)
    )
    is_dense = col("loose_parts") > 1
    candidates = _find_cross_block_candidates(
        postings, unresolved_buckets.filter(~is_dense), labelled_docs, config
    )
    edges = components.union(_verify_candidates(candidates, candidate_texts, config))
    if unresolved_buckets.filter(is_dense).isEmpty():
        return edges
    dense_doc_ids = (
        postings.join(unresolved_buckets.filter(is_dense), "bucket")
        .select("doc_id")
        .distinct()
    )
    dense_texts = materialize_df(
        candidate_texts.join(materialize_df(dense_doc_ids), "doc_id")
    )
    return _add_dense_bucket_edges(edges, sketches, dense_texts, config)


def _add_dense_bucket_edges(
    edges: DataFrame, sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Extend ``edges`` to also connect every matching pair in ``texts``."""
    rare_postings = build_rare_shingle_postings(
        texts, config.shingle_words, config.least
    )
    # Among sets that share a passage, the smallest has the fewest extra shingles and matches most.
    postings = materialize_df(
        _find_shared_buckets(rare_postings, F.min(struct("size", "doc_id"))["doc_id"])
    )
    largest_bucket_leader = F.max(struct("members", "leader"))["leader"].alias("leader")
    assignments = materialize_df(
        _assign_blocks(
            sketches, postings.groupBy("doc_id").agg(largest_bucket_leader), config
        )
    )

    components = _find_connected_components(
        edges.union(_find_edges_within_blocks(assignments, texts, config))
    )
    labelled_docs = materialize_df(_with_component_labels(assignments, components))
    unresolved_buckets = materialize_df(
        _find_unresolved_buckets(postings, labelled_docs, config)
    )
    candidates = _find_cross_block_candidates(
        postings, unresolved_buckets, labelled_docs, config
    )
    return components.union(_verify_candidates(candidates, texts, config))


def _explode_lsh_bands(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one ``(bucket, doc_id)`` row per document and LSH band."""
    band_bytes = config.band_registers * REGISTER_DTYPE.itemsize
    bands = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(config.bands - 1)))
    )
    band_values = substring("registers", col("band") * band_bytes + 1, band_bytes)
    return bands.select(xxhash64("band", band_values).alias("bucket"), "doc_id")


def _find_shared_buckets(postings: DataFrame, leader_agg: Column) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``leader`` and ``members`` for multi-member buckets."""
    buckets = postings.groupBy("bucket").agg(
        leader_agg.alias("leader"), count("*").alias("members")
    )
    return postings.select("bucket", "doc_id").join(
        materialize_df(buckets.filter("members > 1")), "bucket"
    )


def _assign_blocks(
    sketches: DataFrame, doc_leaders: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the sketch, ``leader`` and ``block`` of each document in ``doc_leaders``."""

    @arrow_udf("double")
    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            compare_sketches(
                *_unpack_sketches(*left.flatten()), *_unpack_sketches(*right.flatten())
            ).estimate()
        )

    sketch = struct("registers", "n_shingles")
    members = materialize_df(sketches.drop("set_key").join(doc_leaders, "doc_id"))
    leader_ids = doc_leaders.select(col("leader").alias("doc_id")).distinct()
    leader_sketches = (
        members.join(leader_ids, "doc_id").groupBy("doc_id").agg(F.min(sketch))
    )
    sketch_pairs = members.join(
        materialize_df(leader_sketches.toDF("leader", "theirs")), "leader"
    )
    # A document that collided with its leader only by chance would waste space in that block.
    is_similar = estimate_similarity(sketch, "theirs") >= config.threshold / 2
    leader = when(is_similar, col("leader")).otherwise(col("doc_id"))
    assigned_docs = materialize_df(
        sketch_pairs.withColumn("leader", leader).drop("theirs")
    )

    block_fraction = greatest(
        col("n_bytes") / config.block_bytes, lit(1 / config.block_documents)
    )
    block_counts = materialize_df(
        assigned_docs.groupBy("leader").agg(ceil(F.sum(block_fraction)).alias("blocks"))
    )
    block_id = xxhash64("leader", _hash_partition_id(col("blocks")))
    return (
        assigned_docs.join(block_counts, "leader")
        .withColumn("block", block_id)
        .drop("blocks", "n_bytes")
    )


def _find_edges_within_blocks(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    doc_and_leader_ids = explode(array("doc_id", "leader")).alias("doc_id")
    return _verify_candidates(
        assignments.select("block", doc_and_leader_ids).distinct(), texts, config
    )


def _with_component_labels(assignments: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` that identifies each document's current connected component."""
    joined = assignments.drop("leader").join(components, "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "doc_id"))


def _find_unresolved_buckets(
    postings: DataFrame, labelled_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return buckets that may hold undiscovered edges, with their ``size`` and partition counts.

    Members with the most common label form the main partitions; the rest form the loose partitions.
    """
    by_label = postings.join(labelled_docs, "doc_id").groupBy("bucket", "label")
    label_stats = by_label.agg(
        count("*").alias("n"),
        F.min("block").alias("lowest"),
        F.max("block").alias("highest"),
    )
    buckets = label_stats.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        F.max(struct("n", "label"))["label"].alias("main_label"),
        ceil(F.max("n") / config.block_documents).alias("main_parts"),
        ceil((F.sum("n") - F.max("n")) / config.block_documents).alias("loose_parts"),
        (F.min("lowest") != F.max("highest")).alias("spans_blocks"),
    )
    return buckets.filter(col("spans_blocks") & (col("loose_parts") > 0))


def _build_tiles(
    postings: DataFrame, buckets: DataFrame, labelled_docs: DataFrame
) -> DataFrame:
    """Return the sketches in each ``tile``: two partitions of a bucket, or one loose partition.

    Main partitions are already connected, so they are paired only with loose ones. Within a tile,
    two members must be compared if their ``side`` differs.
    """
    main_parts = col("main_parts")
    loose_parts = col("loose_parts")
    is_main = col("label") == col("main_label")
    partition_id = when(
        is_main, loose_parts + _hash_partition_id(main_parts)
    ).otherwise(_hash_partition_id(loose_parts))
    partner_count = when(is_main, loose_parts).otherwise(loose_parts + main_parts)
    members = postings.join(buckets, "bucket").join(labelled_docs, "doc_id")
    return members.withColumn(
        "partner", explode(sequence(lit(0), partner_count - 1))
    ).select(
        xxhash64(
            "bucket",
            F.least(partition_id, "partner"),
            greatest(partition_id, "partner"),
        ).alias("tile"),
        when(partition_id == col("partner"), col("doc_id"))
        .otherwise(partition_id)
        .alias("side"),
        *["doc_id", "block", "label", "n_shingles", "registers"],
    )


def _find_cross_block_candidates(
    postings: DataFrame,
    buckets: DataFrame,
    labelled_docs: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return ``block`` and ``doc_id`` for documents that may match across each pair of blocks."""

    def find_candidates(batch: pa.Table) -> pa.Table:
        rows = batch.sort_by([("tile", "ascending"), ("block", "ascending")])
        doc_ids = rows["doc_id"].to_numpy()
        block_ids = rows["block"].to_numpy()
        registers, sizes = _unpack_sketches(rows["registers"], rows["n_shingles"])
        pairs = _find_equal_value_pairs(rows["tile"].to_numpy())
        for column in ("side", "label", "block"):
            pairs = pairs[np.not_equal(*rows[column].to_numpy()[pairs.T])]
        is_candidate = np.zeros(len(pairs), bool)
        for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            a, b = pairs[start : start + _PAIR_BATCH_SIZE].T
            comparison = compare_sketches(
                registers[a], sizes[a], registers[b], sizes[b]
            )
            is_candidate[start : start + _PAIR_BATCH_SIZE] = comparison.may_reach(
                config.threshold
            )
        left, right = np.repeat(block_ids[pairs[is_candidate]], 2, axis=0).T
        endpoints = pa.table(
            {
                "left": left,
                "right": right,
                "doc_id": doc_ids[pairs[is_candidate]].ravel(),
            }
        )
        by_block_pair = endpoints.group_by(["left", "right"], use_threads=False)
        batch_candidates = by_block_pair.aggregate([("doc_id", "distinct")])
        return batch_candidates.rename_columns({"doc_id_distinct": "ids"})

    # Most tiles are tiny, so batch them into about one block of rows per Python call.
    member_count = buckets.agg(F.sum("size")).first()[0] or 1
    batch_id = pmod("tile", lit(math.ceil(2 * member_count / config.block_documents)))
    batches = (
        _build_tiles(postings, buckets, labelled_docs)
        .withColumn("bundle", batch_id)
        .groupBy("bundle")
    )
    candidates = batches.applyInArrow(
        find_candidates, "left bigint, right bigint, ids array<bigint>"
    )
    # Deduplicate ids: a block pair collides in many bands, with mostly the same documents in each.
    distinct_ids = array_distinct(flatten(collect_set("ids"))).alias("ids")
    merged = candidates.groupBy(xxhash64("left", "right").alias("block")).agg(
        distinct_ids
    )
    return merged.select("block", explode("ids").alias("doc_id"))


def _find_equal_value_pairs(sorted_values: np.ndarray) -> np.ndarray:
    """Return all index pairs ``(i, j)`` with ``i < j`` that hold equal values in a sorted array."""
    indices = np.arange(len(sorted_values))
    pair_counts = (
        np.searchsorted(sorted_values, sorted_values, side="right") - indices - 1
    )
    offsets = np.repeat(indices + 1 + pair_counts - np.cumsum(pair_counts), pair_counts)
    return np.column_stack(
        [np.repeat(indices, pair_counts), offsets + np.arange(len(offsets))]
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``label``, the smallest id reachable via verified edges in a block."""
    threshold = config.least

    def label_components(block: pa.Table) -> pa.Table:
        labels = block["doc_id"].to_numpy()
        if len(block) > 1:
            shingle_sets = [
                shingle_set(text, config.shingle_words)
                for text in block["text"].to_pylist()
            ]
            intersection = intersection_sizes(shingle_sets)
            union = (
                intersection.diagonal()[:, None]
                + intersection.diagonal()
                - intersection
            )
            adjacency = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            labels = _min_reachable_ids(adjacency | (labels[:, None] == labels), labels)
        return pa.table({"doc_id": block["doc_id"], "label": labels})

    blocks = candidates.join(texts, "doc_id").groupBy("block")
    return blocks.applyInArrow(label_components, "doc_id bigint, label bigint")


def _min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    labels = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def _unpack_sketches(
    registers: pa.Array, sizes: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.frombuffer(b"".join(registers.to_pylist()), REGISTER_DTYPE).reshape(
        len(sizes), -1
    )
    return matrix, sizes.to_numpy()


def _hash_partition_id(partition_count: Column) -> Column:
    return pmod(xxhash64("doc_id"), partition_count)
