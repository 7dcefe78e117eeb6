"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled for every epoch, concatenated and split into fixed-size
blocks. Slots in the mix are assigned to sources by the golden-ratio sequence, so every contiguous
range of slots approximates the target proportions. The n-th slot of a source gets its n-th block.

All running totals are bucketed, so the work stays distributed regardless of the size or number of
sources. Planning a mix does not shuffle any text.
"""

import math
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    left,
    lit,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from tillstream.llm.frames import (
    build_bitmap_filter,
    text_of,
    deterministic_uniform,
    unique_column_name,
    materialize_df,
)
from tillstream.operators.windows import Measure, with_running_totals
from tillstream.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The fractional part of the golden ratio. Decimal arithmetic stays exact for any number of slots.
_INVERSE_GOLDEN_RATIO = Decimal("0.618033988749894849")
_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: sample a ``share`` of all words, with up to ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0


class MixPlan(NamedTuple):
    """A planned mix. In all three tables, ``stream`` wraps the source as a non-null join key."""

    documents: DataFrame
    """``document`` (a key of id and content hash), its ``stream`` and its ``size`` in words."""
    sources: DataFrame
    """``stream``, ``source_size``, ``weight`` and ``target``. Sizes and targets are in words."""
    schedule: DataFrame
    """``slot``, offset ``place``, ``stream``, ``document``, ``epoch``, ``first_word``, ``words``."""

    def taken(self) -> DataFrame:
        """Return each document with its source's size and target, and words sampled (``taken``)."""
        sampled_words = self.schedule.groupBy("document").agg(
            F.sum("words").alias("taken")
        )
        docs_with_sources = self.documents.join(self.sources, "stream")
        return docs_with_sources.join(sampled_words, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "stream.source",
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``(doc_id, source, text)`` rows using ``weights`` of ``(source, weight)``.

    The word budget is allocated by weight. Any excess over a source's epoch cap is redistributed
    to the others, and each source contributes exactly its rounded target. Slot numbers define the
    block order and may have gaps. The result is deterministic.

    A null source is treated as its own source, and sources without a positive weight contribute
    nothing. Null and empty texts have size 0. Rows are deduplicated on id, source and text; null
    ids are allowed. A long text spans multiple blocks. Other columns are ignored; empty input
    returns an empty plan.
    """
    size = regexp_count(text_of("text"), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = docs.select(
        _document_key().alias("document"), _source_key(), size.alias("size")
    )
    documents = materialize_df(doc_sizes.distinct())
    sources = materialize_df(_with_targets(documents, weights, config))
    quotas = materialize_df(_compute_quotas(sources, config))
    blocks = _blocks(documents, quotas, config)
    slots = _assign_slots(quotas)
    schedule = blocks.join(slots, ["stream", "block"]).select(
        "slot", "place", "stream", "document", "epoch", "first_word", "words"
    )
    return MixPlan(documents, sources, schedule)


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return full rows of ``docs``, repeated once for each epoch in which they are sampled.

    Only the last document of a source can be partially sampled. It is included if at least half of
    its words are sampled.
    """
    plan = plan_mix(docs, weights, config)
    key = unique_column_name(docs, "document")
    copies_col = unique_column_name(docs, "copies")
    sampled_words = plan.schedule.groupBy("document").agg(F.sum("words").alias("taken"))
    num_copies = F.round(col("taken") / col("size")).cast("int")
    # Serialize the key to a string so the join and the deduplication share one shuffle.
    with_sizes = sampled_words.join(plan.documents, "document")
    counts = materialize_df(
        with_sizes.select(to_json("document"), num_copies).toDF(key, copies_col)
    )
    candidates = docs.withColumn(key, to_json(_document_key())).filter(
        build_bitmap_filter(counts, key)
    )
    sampled_docs = candidates.join(counts, key).dropDuplicates([key])
    repeated = sampled_docs.withColumn(
        key, explode(array_repeat(lit(0), col(copies_col)))
    )
    return repeated.drop(key, copies_col)


def assign_cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = materialize_df(docs.select("source").distinct())
    order = struct(isnull("source"), "source")
    bucket = struct(
        isnull("source").alias("last"), left("source", lit(2)).alias("start")
    )
    row_number = {"place": Measure(F.sum, lit(1))}
    numbered = with_running_totals(
        sources.withColumn("order", order), [], row_number, "order", bucket
    )
    weight = lit(list(weights))[((col("place") - 1) % len(weights)).cast("int")]
    return numbered.select("source", weight.alias("weight"))


def _document_key() -> Column:
    return struct(
        "doc_id", xxhash64("source", isnull("source"), "text").alias("content")
    )


def _source_key() -> Column:
    return struct("source").alias("stream")


def _with_targets(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` by water-filling.

    The level (words per unit of weight) rises until uncapped sources cover the remaining budget.
    """
    sizes = documents.groupBy("stream").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize_df(
        sizes.join(source_weights, "stream", "left").fillna({"weight": 0.0})
    )

    weight = col("weight")
    cap = config.max_epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = config.share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _compute_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's quota in ``words`` and ``blocks``, and its block offset ``first``."""
    word_quotas = sources.withColumn("words", F.round("target").cast("bigint")).filter(
        "words > 0"
    )
    quotas = word_quotas.withColumn(
        "blocks", _div(col("words") - 1, config.block_words) + 1
    )
    sort_key = deterministic_uniform("stream")
    ordered = quotas.withColumn("order", struct(sort_key, "stream"))
    measures = {"last": Measure(F.sum, col("blocks"))}
    cumulative = with_running_totals(
        ordered, [], measures, "order", floor(sort_key * _slice_count(sources))
    )
    offset = (col("last") - col("blocks")).alias("first")
    return cumulative.select("stream", "source_size", "words", "blocks", offset)


def _assign_slots(quotas: DataFrame) -> DataFrame:
    """Assign each ``slot`` to a ``stream``. ``block`` is the slot's rank within that source."""
    total, source_count = quotas.agg(F.sum("blocks"), count("*")).fillna(0).first()
    slot = col("slot")
    offset = col("first")
    blocks = col("blocks")
    fraction = (slot.cast("decimal(18,0)") * lit(_INVERSE_GOLDEN_RATIO)) % 1
    points = quotas.sparkSession.range(total).toDF("slot")
    points = points.withColumn("point", floor(fraction * total).cast("bigint"))

    # Binning turns the range join of points to cumulative weight intervals into an equi-join.
    bin_size = max(
        1, total // max(source_count, _SLICES_PER_TASK * _slice_count(quotas))
    )
    bins = sequence(_div(offset, bin_size), _div(offset + blocks - 1, bin_size))
    assigned = points.withColumn("cell", _div(col("point"), bin_size)).join(
        quotas.withColumn("cell", explode(bins)), "cell"
    )
    in_range = col("point").between(offset, offset + blocks - 1)
    assigned = materialize_df(
        assigned.filter(in_range).select("stream", "blocks", "slot")
    )
    bucket = _div(slot, math.ceil(max(total, 1) / _slice_count(quotas)))
    ranked = with_running_totals(
        assigned, ["stream"], {"n": Measure(F.sum, lit(1))}, "slot", bucket
    )
    scheduled = ranked.filter(col("n") <= blocks).select(slot, "stream", col("n") - 1)

    # The sequence misses each quota by at most a few slots. Append leftover blocks at the end.
    counts = quotas.join(assigned.groupBy("stream").count(), "stream", "left").fillna(
        {"count": 0}
    )
    under_quota = counts.filter(col("count") < blocks)
    leftover = under_quota.withColumn("block", explode(sequence("count", blocks - 1)))
    leftover = leftover.select(
        (total + offset + col("block")).alias("slot"), "stream", "block"
    )
    return leftover.union(scheduled)


def _blocks(documents: DataFrame, quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Return the document segments that make up each ``block`` of each source."""
    epochs = sequence(lit(0), _div(col("words") - 1, col("source_size")))
    candidates = documents.filter("size > 0").join(quotas, "stream")
    sort_key = col("epoch") + deterministic_uniform(
        lit(config.seed), "epoch", "document"
    )
    order = struct(sort_key.alias("when"), "document").alias("order")
    epoch_docs = candidates.withColumn("epoch", explode(epochs))
    shuffled = epoch_docs.select("stream", "size", "words", "epoch", order)
    bucket = floor(col("order.when") * _slice_count(documents))
    measures = {"end": Measure(F.sum, col("size"))}
    with_offsets = with_running_totals(shuffled, ["stream"], measures, "order", bucket)

    start = col("end") - col("size")
    stop = least("end", "words")
    block_size = config.block_words
    block_ids = sequence(_div(start, block_size), _div(stop - 1, block_size))
    block_start = col("block") * block_size
    segment_start = greatest(start, block_start)
    segment_end = least(stop, block_start + block_size)
    segments = with_offsets.filter(start < stop).withColumn("block", explode(block_ids))
    return segments.select(
        "stream",
        "block",
        "order.document",
        "epoch",
        (segment_start - block_start).alias("place"),
        (segment_start - start).alias("first_word"),
        (segment_end - segment_start).alias("words"),
    )


def _slice_count(df: DataFrame) -> int:
    return _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
