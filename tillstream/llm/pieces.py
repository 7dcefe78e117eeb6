"""Corpus-scale SentencePiece encoding and decoding.

Each distinct word is segmented once. The most frequent words, up to a fixed size in bytes, are
then broadcast so that they never become skewed join keys. The remaining words are joined to the
documents that contain them.
"""

from collections.abc import Callable, Iterator
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    floor,
    log2,
    make_valid_utf8,
    octet_length,
    size,
    struct,
    xxhash64,
)

from tillstream.llm.batches import map_texts, iter_batch_slices
from tillstream.llm.frames import text_of, unique_column_name, materialize_df
from tillstream.llm.piece_lattice import CHARACTERS_PER_TASK, segment_words
from tillstream.llm.piece_model import PieceModel, WordSplitter
from tillstream.session import overriding
from tillstream.sources.scratch import freeing_scratch, scratch_folder

# Lattice tasks are bounded in size, so edges can use hash aggregation without the sort fallback.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
        CHARACTERS_PER_TASK
    )
}
_BATCHES_PER_COUNT = 8


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    common_bytes: int = 24 * 1024 * 1024,
    max_word_bytes: int = 1024,
    decoded_as: str | None = None,
) -> DataFrame:
    """Add or replace ``token_ids`` with the ids the SentencePiece library produces for ``text``.

    ``common_bytes`` limits the size of the broadcast lexicon. A lattice occupies a single row, so
    it is only built for words of up to ``max_word_bytes`` bytes; a text with a longer unsplittable
    run is encoded in full by the library, within its task. Neither limit affects the ids.
    ``decoded_as`` names an optional column for the decoded text, which is cheaper to compute here
    than in a later step.

    Null or empty text yields no ids. All rows, including duplicates, and other columns are kept.
    """
    spark = docs.sparkSession
    splitter = model.word_splitter()
    key_col, rare_col, compressed_col = (
        unique_column_name(docs, name) for name in ("key", "rare", "packed")
    )
    # Including doc_id in the join key avoids skew from heavily duplicated texts.
    keyed_df = docs.withColumn(key_col, xxhash64("doc_id", "text"))
    texts_df = keyed_df.select(col(key_col).alias("key"), text_of("text").alias("text"))

    scratch_dir = scratch_folder(spark, "rare-words")
    with freeing_scratch():
        word_counts_df = _count_words(texts_df, splitter)
        words_df = materialize_df(
            word_counts_df.filter(octet_length("word") <= max_word_bytes)
        )
        with overriding(spark, _HASH_AGGREGATE_CONF):
            lexicon_df = materialize_df(segment_words(words_df, model))
        common_words_bc = spark.sparkContext.broadcast(
            _collect_frequent_words(lexicon_df, common_bytes)
        )
        rare_words_df = materialize_df(
            _look_up_rare_words(texts_df, lexicon_df, splitter, common_words_bc),
            scratch_dir,
        ).toDF(key_col, rare_col)

    # Compression shrinks the only full-text shuffle by a third.
    compressed_df = keyed_df.withColumn(
        compressed_col, map_texts(_compress, make_valid_utf8("text"), "binary")
    )
    # A sort-merge join also runs compression and assembly in separate tasks, one Python worker each.
    joined_df = compressed_df.join(rare_words_df.hint("merge"), key_col, "left")
    decode = _make_decoder(model) if decoded_as else None
    assembled = _assemble_token_ids(
        col(compressed_col), col(rare_col), splitter, common_words_bc, model, decode
    )
    new_columns = {"text": assembled["text"], "token_ids": assembled["ids"]}
    if decoded_as:
        new_columns[decoded_as] = assembled["decoded"]
    return joined_df.withColumns(new_columns).drop(key_col, rare_col, compressed_col)


def decode_pieces(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Control ids are skipped. Null and out-of-vocabulary ids decode as the unknown piece, and invalid
    UTF-8 byte pieces as U+FFFD. As in SentencePiece, the U+2581 marker decodes as a space.
    """
    return arrow_udf(_make_decoder(model), "string")(token_ids)


def _make_decoder(model: PieceModel) -> Callable[[pa.Array], pa.Array]:
    vocab_size = model.processor.vocab_size()
    unk_id = model.processor.unk_id()
    surfaces = model.surfaces()
    is_empty = pc.binary_length(surfaces).to_numpy() == 0

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy().copy()
        offsets = _offsets(id_lists)
        ids[(ids < 0) | (ids >= vocab_size)] = unk_id
        # The first non-empty piece of each text uses its start-of-text surface form.
        for start, stop in pairwise(offsets):
            non_empty_indices = (i for i in range(start, stop) if not is_empty[ids[i]])
            ids[list(islice(non_empty_indices, 1))] += vocab_size
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces.take(ids)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    return decode


def _count_words(texts_df: DataFrame, splitter: WordSplitter) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            _split_into_words(batch["text"], splitter).flatten().value_counts()
            for batch in batches
        )
        for chunk in batched(batch_counts, _BATCHES_PER_COUNT):
            counts = pa.Table.from_struct_array(pa.concat_arrays(chunk))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from totals.rename_columns(
                {"values": "word", "counts_sum": "n"}
            ).to_batches()

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "word string, n bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("n").alias("n"))


def _collect_frequent_words(lexicon_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect ``word`` and ``ids`` for the top frequency buckets that fully fit in ``max_bytes``."""
    frequency_bucket = floor(4 * log2("n"))
    entry_bytes = octet_length("word") + 4 * size("ids") + 8
    min_bucket, total_bytes = float("inf"), 0
    for bucket, bucket_bytes in sorted(
        lexicon_df.groupBy(frequency_bucket).agg(F.sum(entry_bytes)).collect(),
        reverse=True,
    ):
        total_bytes += bucket_bytes
        if total_bytes <= max_bytes:
            min_bucket = bucket
    return (
        lexicon_df.filter(frequency_bucket >= min_bucket)
        .select("word", "ids")
        .toArrow()
        .combine_chunks()
    )


def _look_up_rare_words(
    texts_df: DataFrame,
    lexicon_df: DataFrame,
    splitter: WordSplitter,
    common_words_bc: Broadcast,
) -> DataFrame:
    """Return, for each ``key``, the lexicon entries of its words that were not broadcast."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _split_into_words(batch["text"], splitter)
            is_rare = _find_word_indices(
                common_words_bc.value["word"], words.flatten()
            ).is_null()
            keys = batch["key"].take(words.value_parent_indices().filter(is_rare))
            yield pa.record_batch(
                {"key": keys, "word": words.flatten().filter(is_rare)}
            )

    entries_df = texts_df.mapInArrow(
        extract_rare_words, "key bigint, word string"
    ).join(lexicon_df, "word")
    return entries_df.groupBy("key").agg(
        collect_set(struct("word", "ids")).alias("entries")
    )


def _assemble_token_ids(
    compressed_text: Column,
    rare_entries: Column,
    splitter: WordSplitter,
    common_words_bc: Broadcast,
    model: PieceModel,
    decode: Callable[[pa.Array], pa.Array] | None,
) -> Column:
    """Build a struct of decompressed ``text``, concatenated word ``ids`` and ``decoded`` text."""
    unk_id = None if model.byte_ids else model.processor.unk_id()

    @arrow_udf("text string, ids array<int>, decoded string")
    def assemble(compressed_batch: pa.Array, entries: pa.Array) -> pa.Array:
        texts = _decompress(compressed_batch)
        words = _split_into_words(texts.fill_null(""), splitter)
        rare_lexicon = pa.Table.from_struct_array(entries.flatten()).cast(
            common_words_bc.value.schema
        )
        lexicon = pa.concat_tables([common_words_bc.value, rare_lexicon])
        word_indices = _find_word_indices(lexicon["word"], words.flatten())
        pieces = lexicon["ids"].combine_chunks().take(word_indices)
        ids = pa.ListArray.from_arrays(
            _offsets(pieces)[_offsets(words)], pieces.flatten()
        )
        if word_indices.null_count:
            fallback_rows = (
                words.value_parent_indices()
                .filter(word_indices.is_null())
                .unique()
                .to_numpy()
            )
            fallback_ids = splitter.processor.encode(
                texts.take(fallback_rows).to_pylist(), num_threads=1
            )
            row_indices = np.arange(len(ids))
            row_indices[fallback_rows] = len(ids) + np.arange(len(fallback_rows))
            ids = pa.concat_arrays([ids, pa.array(fallback_ids, ids.type)]).take(
                row_indices
            )
        if unk_id is not None:
            ids = _merge_consecutive_unknowns(ids, unk_id)
        decoded = decode(ids) if decode else pa.nulls(len(ids), pa.string())
        return pa.StructArray.from_arrays(
            [texts, ids, decoded], ["text", "ids", "decoded"]
        )

    return assemble(compressed_text, rare_entries)


def _merge_consecutive_unknowns(id_lists: pa.Array, unk_id: int) -> pa.Array:
    """Collapse each run of unknown ids into one, as SentencePiece does without byte fallback."""
    ids = id_lists.flatten().to_numpy()
    row_indices = id_lists.value_parent_indices().to_numpy()
    is_repeat = (
        (ids == unk_id)
        & (np.roll(ids, 1) == unk_id)
        & (np.diff(row_indices, prepend=-1) == 0)
    )
    offsets = np.searchsorted(row_indices[~is_repeat], np.arange(len(id_lists) + 1))
    return pa.ListArray.from_arrays(offsets, ids[~is_repeat])


def _split_into_words(texts: pa.Array, splitter: WordSplitter) -> pa.ListArray:
    return pa.concat_arrays(
        [splitter.split(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
    )


def _find_word_indices(lexicon_words: pa.ChunkedArray, words: pa.Array) -> pa.Array:
    """Return each word's lexicon index, or null. The hash table holds only the batch's words."""
    encoded = words.dictionary_encode()
    matches = pc.index_in(lexicon_words, encoded.dictionary).combine_chunks()
    word_indices = np.full(len(encoded.dictionary), -1, np.int32)
    word_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return pa.array(word_indices, mask=word_indices < 0).take(encoded.indices)


def _offsets(lists: pa.Array) -> np.ndarray:
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)])


def _compress(texts: pa.Array) -> list[bytes | None]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        None if raw is None else compress(raw)
        for raw in texts.cast(pa.binary()).to_pylist()
    ]


def _decompress(compressed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [raw and decompress(raw) for raw in compressed.to_pylist()], pa.string()
    )
