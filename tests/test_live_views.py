"""Test that live view results are independent of micro-batch boundaries, restarts and replays."""

from itertools import batched

import pytest

from tests.compare import assert_same_rows, connect_duckdb, collect_rows
from tests.faults import crash_before_commit
from tests.rows import at, write_stream_file, event, make_message_rows, read_dataset
from tillstream.sources.datasets import landed_events
from tillstream.sources.topics import FileTopic
from tillstream.specs import spec_sql
from tillstream.streaming import carts, queries, traffic, users, visits
from tillstream.streaming.jobs import run_available_now

VIEWS = {
    queries.stream_ingest_health: traffic.ingest_health,
    queries.stream_hourly_totals: traffic.hourly_totals,
    queries.stream_closed_window_counts: traffic.closed_window_counts,
    queries.stream_trending_products: traffic.trending_products,
    queries.stream_payment_failure_alerts: carts.payment_failure_alerts,
    queries.stream_cart_state: carts.cart_state,
    queries.stream_checkout_payment_match: carts.checkout_payment_match,
    queries.stream_user_visits: visits.user_visits,
    queries.stream_user_profile_upsert: users.user_profiles,
    queries.stream_new_and_known_users: users.new_and_known_users,
}


@pytest.mark.parametrize("query", VIEWS, ids=lambda query: query.__name__)
def test_incremental_view_matches_batch_sql_after_crash(
    spark, odd_dir, warehouse, inbox, topic, query
):
    needs_history = query is queries.stream_new_and_known_users
    history = [landed_events(spark, str(odd_dir))] if needs_history else []
    source = topic if VIEWS[query].__module__ == carts.__name__ else topic.stream()
    view = VIEWS[query](source, warehouse, *history)
    messages = sorted(
        read_dataset(odd_dir, "topic_messages"), key=lambda row: row["msg_offset"]
    )
    first_batch, second_batch = batched(messages, 2 * len(messages) // 3)

    write_stream_file(inbox, first_batch)
    run_available_now(view.job)
    write_stream_file(inbox, second_batch)
    crash_before_commit(view.job)
    assert_same_rows(
        view.caught_up(), collect_rows(connect_duckdb(odd_dir).sql(spec_sql(query)))
    )


def test_state_is_intact_after_batch_replay(warehouse, inbox, topic):
    view = traffic.hourly_totals(topic.stream(), warehouse)
    write_stream_file(inbox, make_message_rows([event(amount=1.0)]))
    crash_before_commit(view.job)
    write_stream_file(inbox, make_message_rows([event(amount=2.0)], 1))
    assert_same_rows(view.caught_up(), [(at(), "product_view", 2, 3.0)])


def test_late_successful_payments_retract_failure_alerts(warehouse, inbox, topic):
    view = carts.payment_failure_alerts(topic, warehouse)
    write_stream_file(
        inbox, make_message_rows([event("payment_failure") for _ in range(3)])
    )
    assert_same_rows(
        view.caught_up(), [(at(-minutes), 3, 3, 1.0) for minutes in (0, 15, 30, 45)]
    )
    write_stream_file(
        inbox,
        make_message_rows(
            [event("payment_success", timestamp=at(-1)) for _ in range(4)], 3
        ),
    )
    assert_same_rows(view.caught_up(), [(at(), 3, 3, 1.0)])


def test_late_event_merges_two_visits_across_midnight(warehouse, inbox, topic):
    view = visits.user_visits(topic.stream(), warehouse)
    write_stream_file(
        inbox, make_message_rows([event(timestamp=at(700)), event(timestamp=at(760))])
    )
    assert view.caught_up().count() == 2
    write_stream_file(
        inbox, make_message_rows([event("payment_success", timestamp=at(730))], 2)
    )
    assert_same_rows(view.caught_up(), [(7, at(700), at(760), 3, True)])


def test_cart_state_keeps_lowest_offset_per_event_id_across_event_types(
    warehouse, inbox, topic
):
    def make_cart_add(event_id: str, quantity: int) -> dict:
        return event("add_to_cart", event_id=event_id, cart_id="c", quantity=quantity)

    view = carts.cart_state(
        FileTopic(topic.location, {"maxFilesPerTrigger": "1"}), warehouse
    )
    write_stream_file(
        inbox, make_message_rows([make_cart_add("view", 1), make_cart_add("a", 10)], 5)
    )
    write_stream_file(
        inbox,
        make_message_rows(
            [make_cart_add("a", 100), event(event_id="view"), make_cart_add("", 1000)]
        ),
    )
    assert_same_rows(view.caught_up().select("units"), [(1100,)])


def test_checkouts_join_payments_across_midnight_in_either_arrival_order(
    warehouse, inbox, topic
):
    def make_event(event_type: str, minutes: float) -> dict:
        return event(event_type, cart_id="c", timestamp=at(minutes))

    view = carts.checkout_payment_match(topic, warehouse)
    write_stream_file(
        inbox,
        make_message_rows(
            [make_event("checkout", 700), make_event("payment_failure", 2160)]
        ),
    )
    run_available_now(view.job)
    payments = [
        make_event("payment_success", minutes) for minutes in (699.99, 700, 760, 760.01)
    ]
    write_stream_file(
        inbox,
        make_message_rows(
            [*payments, make_event("checkout", 2100), make_event("checkout", 2099)], 2
        ),
    )
    assert_same_rows(
        view.caught_up().select("checkout_offset", "payment_offset", "wait_seconds"),
        [(0, 3, 0.0), (0, 4, 3600.0), (6, 1, 3600.0), (7, None, None)],
    )
