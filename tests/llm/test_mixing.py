from collections import Counter, defaultdict

import pytest

from tests.llm.samples import (
    assert_extra_columns_unchanged,
    create_df_with_extra_columns,
    generate_text,
    read_rows,
)
from tillstream.llm import queries
from tillstream.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"


def compute_expected_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_words = sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_words * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * source_sizes[source]
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_meets_targets(actual: list, input_rows: list[tuple]) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for _, source, text in set(input_rows):
        source_sizes[source] += len((text or "").split())
    targets = compute_expected_targets(source_sizes)
    assert len(actual) == len(set(input_rows))
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mix_meets_targets_on_sample_data(spark, data_root):
    docs = read_rows(data_root / "sf0.01", "documents")
    actual = queries.source_mix(spark, str(data_root / "sf0.01")).collect()
    assert_meets_targets(
        actual, [(doc["doc_id"], doc["source"], doc["text"]) for doc in docs]
    )


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark):
    rows = [(n, "hot", generate_text(n, 50)) for n in range(100)] + [
        (100, "hot", generate_text(0, 50_000))
    ]
    rows += [
        (101, None, "a b c"),
        (102, "", "d"),
        (103, "É", generate_text(1, 9000)),
        (104, "Z", None),
    ]
    rows += [(None, "z", "e f"), (None, "z", "g h"), (105, "z", ""), rows[0]]
    docs_df = create_df_with_extra_columns(spark, rows, DOCS)
    weights_df = assign_cyclic_weights(docs_df, (1.0, 2.0, 3.0))
    baseline, repartitioned = (
        plan_mix(df, weights_df).taken().collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    assert_meets_targets(baseline, rows)
    assert Counter(baseline) == Counter(repartitioned)


def test_schedule_has_equal_blocks_and_keeps_proportions_in_every_prefix(spark):
    docs_df = create_df_with_extra_columns(
        spark,
        [(n, "abc"[n % 3], generate_text(n, 20 + n % 41)) for n in range(300)],
        DOCS,
    )
    proportions = {"a": 0.1, "b": 0.3, "c": 0.6}
    mix = plan_mix(
        docs_df,
        create_df_with_extra_columns(spark, list(proportions.items()), WEIGHTS),
        MixConfig(block_words=16),
    )
    slot_positions = defaultdict(list)
    word_counts = Counter()
    for row in mix.schedule.collect():
        slot_positions[row.slot, row.stream.source] += range(
            row.place, row.place + row.words
        )
        word_counts.update(
            (row.document, row.epoch, row.first_word + offset)
            for offset in range(row.words)
        )

    assert max(word_counts.values()) == 1
    assert len({slot for slot, _ in slot_positions}) == len(slot_positions)
    assert sum(
        sorted(positions) != list(range(16)) for positions in slot_positions.values()
    ) <= len(proportions)
    source_counts = Counter()
    for count, (_, source) in enumerate(sorted(slot_positions), 1):
        source_counts[source] += 1
        assert abs(source_counts[source] - count * proportions[source]) <= 4


def test_upsamples_and_downsamples_whole_documents(spark):
    rows = [
        (n, "big" if n < 50 else "small" if n < 60 else "unweighted", "one two")
        for n in range(70)
    ]
    weights_df = create_df_with_extra_columns(
        spark, [("big", 1.0), ("small", 9.0), ("unweighted", None)], WEIGHTS
    )
    mixed = mix_documents(
        create_df_with_extra_columns(spark, rows + rows[-15:], DOCS), weights_df
    ).collect()
    assert Counter(row.source for row in mixed) == {"big": 40, "small": 30}
    assert_extra_columns_unchanged(mixed)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_df_with_extra_columns(spark, [], DOCS)
    assert (
        mix_documents(docs_df, assign_cyclic_weights(docs_df, (1.0,))).collect() == []
    )
