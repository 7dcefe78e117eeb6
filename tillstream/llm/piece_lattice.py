"""Segment words into pieces with joins and Viterbi decoding, entirely in Spark SQL.

A word's lattice consists of its substrings that are in the vocabulary. A forward pass visits the
edges by end position, shortest first, and stores the last edge of the best path to each position.
A second pass backtracks through these from the end of the word.

In a unigram model the best path has the highest total score. BPE scores are merge ranks, so summing
them would not reproduce the BPE segmentation. Instead, an edge is selected if BPE would perform its
merge: its right half is the best edge so far, and its left half ends the preceding best path and is
not merged into anything else first.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tillstream.llm.piece_model import PIECE_SCHEMA, SPACE, PieceModel
from tillstream.sources.literals import create_literal_df

CHARACTERS_PER_TASK = 128 * 1024
_ENDING = 4
_EDGE_SCHEMA = (
    "struct<stop: int, width: int, id: int, score: float,"
    " right_width: int, border: int, left_place: int, tail_ends: array<float>>"
)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to distinct, non-empty values of ``word``. The input is scanned twice."""
    character_count = words.agg(F.sum(length("word"))).first()[0] or 1
    # Partition by word before building and grouping the edges, so only the words are shuffled.
    partitioned_words = words.repartition(
        math.ceil(character_count / CHARACTERS_PER_TASK), "word"
    )
    edges = sort_array(collect_list("edge")).alias("edges")
    lattices = (
        _build_lattice_edges(partitioned_words, model)
        .groupBy(*words.columns)
        .agg(edges)
    )
    best = _viterbi(
        col("edges"), _score_bpe_edge if model.merges else _score_unigram_edge
    )
    return lattices.select(*words.columns, _backtrack(best, model).alias("ids"))


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``edge`` for each piece in the word. Edges for unknown characters have a null id."""
    pieces = create_literal_df(words.sparkSession, model.piece_rows(), PIECE_SCHEMA)
    stop, width = col("stop"), col("width")
    # The suffix ending at a position bounds the length of any piece that ends there.
    by_suffix = pieces.groupBy(right("piece", lit(_ENDING)).alias("ending"))
    max_piece_lengths = by_suffix.agg(F.max(length("piece")).alias("reach"))
    suffix = substring("word", greatest(stop - _ENDING + 1, lit(1)), _ENDING)
    max_width = least(stop, greatest("reach", lit(_ENDING - 1)))
    substrings = (
        words.withColumn("stop", explode(sequence(lit(1), length("word"))))
        .withColumn("ending", suffix)
        .join(broadcast(max_piece_lengths), "ending", "left")
        .withColumn("width", explode(sequence(lit(1), max_width)))
        .withColumn("piece", substring("word", stop - width + 1, width))
    )
    # Broadcast the piece table: its size depends on the vocabulary, not the corpus.
    matched = substrings.join(broadcast(pieces), "piece", "left")
    score = coalesce("score", lit(model.unknown_score).cast("float")).alias("score")
    # F.aggregate runs in interpreted mode, so precompute the fields for each edge's two halves.
    right_width = width - col("joint")
    merge_fields = [
        right_width.alias("right_width"),
        (stop - right_width).alias("border"),
        (col("joint") - 1).alias("left_place"),
    ]
    edge = struct(stop, width, "id", score, *merge_fields, "tail_ends")
    return matched.filter(isnotnull("id") | (width == 1)).withColumn("edge", edge)


def _viterbi(
    edges: Column, score_edge: Callable[[Column, Column], tuple[Column, Column]]
) -> Column:
    """Return the last edge of the best path to each position, or null for position 0.

    The state holds the ``settled`` edges of completed positions and the ``leading`` edge of the
    current one. ``score_edge`` returns the entry to store and whether it replaces the leading edge.
    """

    def step(best: Column, edge: Column) -> Column:
        entry, is_better = score_edge(best, edge)
        next_position_state = struct(
            finalize(best).alias("settled"), entry.alias("leading")
        )
        updated_state = struct(best["settled"].alias("settled"), entry.alias("leading"))
        return (
            when(edge["width"] == 1, next_position_state)
            .when(is_better, updated_state)
            .otherwise(best)
        )

    def finalize(best: Column) -> Column:
        return concat(best["settled"], array(best["leading"]))

    initial_state = struct(array(), lit(None)).cast(
        f"struct<settled: array<{_EDGE_SCHEMA}>, leading: {_EDGE_SCHEMA}>"
    )
    return aggregate(edges, initial_state, step, finalize)


def _score_unigram_edge(best: Column, edge: Column) -> tuple[Column, Column]:
    start = edge["stop"] - edge["width"]
    previous_edge = when(edge["width"] == 1, best["leading"]).otherwise(
        best["settled"][start]
    )
    score = coalesce(previous_edge["score"], lit(0.0).cast("float")) + edge["score"]
    return edge.withField("score", score), score >= best["leading"]["score"]


def _score_bpe_edge(best: Column, edge: Column) -> tuple[Column, Column]:
    left_merge_score = get(
        best["settled"][edge["border"]]["tail_ends"], edge["left_place"]
    )
    return edge, (best["leading"]["width"] == edge["right_width"]) & (
        edge["score"] > left_merge_score
    )


def _backtrack(best: Column, model: PieceModel) -> Column:
    def step(path: Column, edge: Column) -> Column:
        fallback_ids = _fallback_ids(substring("word", edge["stop"], 1), model)
        edge_ids = when(isnull(edge["id"]), fallback_ids).otherwise(array(edge["id"]))
        ids = concat(edge_ids, path["ids"])
        extended_path = struct(
            (edge["stop"] - edge["width"]).alias("start"), ids.alias("ids")
        )
        return when(edge["stop"] == path["start"], extended_path).otherwise(path)

    initial_path = struct(length("word"), array()).cast(
        "struct<start: int, ids: array<int>>"
    )
    return aggregate(reverse(best), initial_path, step)["ids"]


def _fallback_ids(character: Column, model: PieceModel) -> Column:
    """Return an unknown character's UTF-8 byte ids, or the unknown id without byte fallback."""
    if not model.byte_ids:
        return array(lit(model.processor.unk_id()))
    return transform(
        regexp_extract_all(F.hex(translate(character, " ", SPACE)), lit(".."), 0),
        lambda byte: lit(model.byte_ids)[conv(byte, 16, 10).cast("int")],
    )
