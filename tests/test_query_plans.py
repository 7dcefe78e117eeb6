"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from tillstream.analytics import queries as analytics
from tillstream.audits import queries as audits
from tillstream.operators import queries as operators
from tillstream.operators.parsing import explode_raw_fields, valid_backfill_rows
from tillstream.session import overriding
from tillstream.sources.datasets import backfill_events, topic_messages


@pytest.fixture
def plan_of(spark, odd_dir):
    """Return a function that gets a query's physical plan for inputs too large to broadcast."""

    def get_physical_plan(query) -> str:
        no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with overriding(
            spark, no_broadcast_conf | {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            return (
                query(spark, str(odd_dir))
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return get_physical_plan


@pytest.mark.parametrize(
    "query",
    [
        operators.landable_records,
        operators.payload_payments,
        operators.request_verdicts,
    ],
)
def test_json_is_parsed_once_without_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


def test_checkouts_reparse_only_the_address(plan_of):
    plan = plan_of(operators.payload_checkouts)
    assert plan.count("from_json(") == 2 and "Exchange" not in plan


def test_field_discovery_parses_each_message_once(plan_of):
    assert (
        plan_of(lambda *args: explode_raw_fields(topic_messages(*args))).count(
            "from_json("
        )
        == 1
    )


def test_backfill_parses_each_timestamp_once(plan_of):
    assert (
        plan_of(lambda *args: valid_backfill_rows(backfill_events(*args))).count(
            "RLIKE"
        )
        == 4
    )


def test_count_by_event_type_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of(analytics.count_by_event_type)
    assert "ReadSchema: struct<event_type:string>" in plan and "partial_count" in plan


def test_daily_revenue_pushes_down_filter_and_deduplicates_before_shuffle(plan_of):
    plan = plan_of(analytics.daily_revenue)
    assert re.search(r"PushedFilters: \[[^\n]*In\(event_type", plan)
    assert re.search(r"WindowGroupLimit[^\n]*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        analytics.conversion_funnel,
        analytics.event_transition_counts,
        analytics.cart_value_by_category,
        analytics.product_price_history,
        analytics.products_carted_together,
        analytics.session_summary,
        audits.reconcile_topic_with_table,
        audits.gate_disagreement_counts,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(plan_of, query):
    assert not re.search("Python|Pandas|Arrow|Cartesian|Broadcast", plan_of(query))
