"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history with every request stores a conversation once per turn.
Rolling hashes over the turns identify which logged conversations are prefixes of others. This
deduplication shuffles only hashes, and only the maximal conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    isnotnull,
    length,
    lit,
    md5,
    replace,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillstream.llm.frames import text_of, materialize_df
from tillstream.operators.windows import Measure, with_running_totals

UNKNOWN_ROLE = "unknown"
_MAX_TURN = 2**63 - 1
_HASH_HALVES = ("high", "low")
_ZERO_WIDTH_SPACE = "\u200b"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML.

    Any of the ``markers`` found in a role or text is escaped by inserting a zero-width space after
    its first character, so it isn't parsed as markup.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 1024
) -> DataFrame:
    """Deduplicate and render conversations from rows of ``(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies`` (the number of identical conversations,
    of which the smallest id is kept), ``text`` and ``trained_spans``, the code point offsets of
    each response including its closing. Conversations are split into one part per ``part_turns``
    turn numbers, counted from 0, so that no row or task has to hold an arbitrarily long log.

    Conversations are compared by their sequence of roles and texts, not by turn numbers. A null
    role becomes "unknown", a null text becomes empty, and a null turn sorts last. Duplicate rows
    count once, and distinct rows with the same turn are ordered by hash. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored; empty input returns an empty result.
    """
    turn = coalesce(col("turn").cast("bigint"), lit(_MAX_TURN))
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = text_of("text")
    digest = unhex(md5(concat_ws(":", length(role), role, text)))
    normalized = turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        floor(turn / part_turns).alias("stretch"),
        struct(turn.alias("turn"), digest.alias("digest")).alias("order"),
        role.alias("role"),
        text.alias("text"),
    )

    prefixes = materialize_df(
        _with_prefix_hashes(normalized.select("conv_id", "stretch", "order").distinct())
    )
    part = F.row_number().over(Window.partitionBy("conv_id").orderBy("stretch")) - 1
    buckets = prefixes.select("conv_id", "stretch").distinct()
    parts = materialize_df(
        buckets.join(_find_maximal_conversations(prefixes), "conv_id").withColumn(
            "part", part
        )
    )

    sorted_turns = sort_array(collect_set(struct("order", "role", "text"))).alias(
        "turns"
    )
    retained_turns = normalized.join(parts, ["conv_id", "stretch"])
    return _render_parts(
        retained_turns.groupBy(*parts.columns).agg(sorted_turns), template
    )


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add 128-bit prefix hashes that exclude (``before``) and include (``through``) each turn.

    A prefix hash is the XOR of per-turn hashes of position and content. XOR is associative, so the
    buckets of a conversation can be processed in parallel.
    """
    row_number = {"place": Measure(F.sum, lit(1))}
    bucket = col("stretch")
    numbered = materialize_df(
        with_running_totals(turns, ["conv_id"], row_number, "order", bucket)
    )
    turn_hash = {
        half: xxhash64(lit(half), "place", "order.digest") for half in _HASH_HALVES
    }
    running_xor = {half: Measure(bit_xor, value) for half, value in turn_hash.items()}
    previous_hash = [
        col(half).bitwiseXOR(value).alias(half) for half, value in turn_hash.items()
    ]
    return with_running_totals(
        numbered, ["conv_id"], running_xor, "order", bucket
    ).select(
        "conv_id",
        "stretch",
        struct((col("place") - 1).alias("place"), *previous_hash).alias("before"),
        struct("place", *_HASH_HALVES).alias("through"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``copies`` for distinct conversations that no other one extends."""
    full_hashes = prefixes.groupBy("conv_id").agg(F.max("through").alias("hash"))
    deduplicated = full_hashes.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    proper_prefixes = prefixes.select(col("before").alias("hash")).distinct()
    return deduplicated.join(proper_prefixes, "hash", "left_anti").drop("hash")


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape(text: Column) -> Column:
        for marker in template.markers:
            text = replace(
                text, lit(marker), lit(marker[0] + _ZERO_WIDTH_SPACE + marker[1:])
            )
        return text

    def format_turn(turn: Column) -> Column:
        head = concat(
            lit(template.opening), escape(turn["role"]), lit(template.separator)
        )
        body = concat(escape(turn["text"]), lit(template.closing))
        is_trained = turn["role"] == template.trained_role
        return struct(
            head.alias("head"), body.alias("body"), is_trained.alias("is_trained")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_trained"], with_span).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    initial_acc = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, end: int>>>"
    )
    rendered_turns = transform("turns", lambda turn: concat(turn["head"], turn["body"]))
    return parts.withColumn("turns", transform("turns", format_turn)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        "copies",
        array_join(rendered_turns, "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
