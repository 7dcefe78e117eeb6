"""Edge-case tests for each report, using small inputs and hand-computed expected results."""

import math
from datetime import date

from tests.rows import at, event, landed, make_message_rows
from tillstream.analytics import queries

DAY = date(2025, 3, 1)
MONDAY = date(2025, 2, 24)
TICK = 1 / 60_000_000
ADD = "add_to_cart"
PAID = "payment_success"
FAILED = "payment_failure"


def test_event_types_are_counted_without_normalization(expect):
    rows = [landed("login"), landed("LOGIN"), *[landed("")] * 2]
    expect(
        queries.count_by_event_type,
        [("login", 1), ("LOGIN", 1), ("", 2)],
        landed_events=rows,
    )


def test_cart_is_abandoned_after_exactly_one_idle_day(expect):
    events = [
        event(ADD, cart_id="idle", quantity=2, price=1.5, timestamp=at(days=-2)),
        event(FAILED, cart_id="idle", user_id=8, timestamp=at(days=-1)),
        event(ADD, cart_id="recent", timestamp=at(TICK, days=-1)),
        *[
            event(event_type, cart_id="paid", timestamp=at(days=-3))
            for event_type in (PAID, ADD)
        ],
    ]
    expected = [("idle", 8, at(days=-1), "payment", 2, 3.0)]
    expect(queries.abandoned_carts, expected, topic_messages=make_message_rows(events))


def test_active_users_use_rolling_7_and_30_day_windows(expect):
    rows = [landed(user_id=days, timestamp=at(days=days)) for days in (0, 6, 7, 29, 30)]
    counts_by_day = {0: (1, 1), 6: (2, 2), 7: (2, 3), 29: (1, 4), 30: (2, 4)}
    expected = [
        (at(days=days).date(), 1, *counts, 1) for days, counts in counts_by_day.items()
    ]
    expect(queries.active_users_rolling, expected, landed_events=rows)


def test_cart_add_takes_category_from_view_at_same_timestamp(expect):
    views = [landed(product_id="P", category=name) for name in ("home", "books", "")]
    same_time_add = landed(ADD, product_id="P", category="own", quantity=2, price=3.0)
    earlier_add = landed(
        ADD, product_id="P", quantity=1, price=math.nan, timestamp=at(-TICK)
    )
    expected = [(DAY, "books", 1, 2, 6.0), (DAY, None, 1, 1, 0.0)]
    expect(
        queries.cart_value_by_category,
        expected,
        landed_events=[*views, same_time_add, same_time_add, earlier_add],
    )


def test_checkout_total_has_half_cent_tolerance(expect):
    events = [
        event("checkout", cart_id="empty", total_items=0, total_value=0.005),
        event("checkout", cart_id="empty", total_value=0.0051),
        event("checkout", cart_id="c", total_items=3),
        event(ADD, cart_id="c", quantity=2, price=1.0),
        event(ADD, cart_id="c", quantity=1, price=1.0, timestamp=at(TICK)),
    ]
    expected = [(1, "empty", None, 0, 0.0051, 0.0), (2, "c", 3, 2, None, 2.0)]
    expect(
        queries.checkout_total_mismatches,
        expected,
        topic_messages=make_message_rows(events),
    )


def test_funnel_allows_equal_timestamps_but_not_skipped_stages(expect):
    stages = ("product_view", ADD, "checkout", PAID)
    minutes = {
        "at once": (0, 0, 0, 0),
        "early checkout": (0, 2, 1, 3),
        "early cart": (1, 0, 2, 3),
    }
    rows = [
        landed(stage, session_id=session, timestamp=at(minute))
        for session, times in minutes.items()
        for stage, minute in zip(stages, times, strict=True)
    ]
    rows += [landed(session_id="only looks"), landed(ADD, session_id="never looks")]
    expect(queries.conversion_funnel, [(DAY, 4, 2, 1, 1, 0.25)], landed_events=rows)


def test_tied_customers_get_equal_scores(expect):
    orders = [
        (1, "a", 0.125),
        (1, "a", 0.1),
        (2, "b", 2e9),
        (2, "c", -0.125),
        (3, "", 9.0),
    ]
    rows = [
        landed(PAID, user_id=u, order_id=order, amount=amount)
        for u, order, amount in orders
    ]
    expected = [(1, at(), 1, 13, 1, 1, 3), (2, at(), 2, -13, 1, 3, 1)]
    expect(queries.customer_value_scores, expected, landed_events=rows)


def test_retried_payment_counts_once_on_earliest_day(expect):
    rows = [
        landed(PAID, event_id="a", amount=5.0),
        landed(PAID, event_id="a", amount=1.0, timestamp=at(days=1)),
        *[
            landed(event_type, event_id="b", amount=2.0)
            for event_type in (PAID, FAILED)
        ],
        *[
            landed(PAID, event_id="", amount=n, timestamp=at(days=1))
            for n in (-1.0, math.inf)
        ],
    ]
    expected = [(DAY, 1, 5.0, 1, 2.0, 5.0), (date(2025, 3, 2), 2, -1.0, 0, 0.0, 4.0)]
    expect(queries.daily_revenue, expected, landed_events=rows)


def test_transitions_break_timestamp_ties_by_event_id(expect):
    rows = [
        landed("x", event_id="b"),
        landed("y", event_id="a"),
        landed("y", timestamp=at(0.5)),
    ]
    expected = [
        ("y", "x", 1, 0.5, 0.0),
        ("x", "y", 1, 1.0, 30.0),
        ("y", None, 1, 0.5, None),
    ]
    expect(queries.event_transition_counts, expected, landed_events=rows * 2)


def test_accounts_are_linked_transitively_by_non_empty_ip(expect):
    logins = [(3, "a"), (2, "a"), (2, "b"), (1, "b"), (1, ""), (4, ""), (4, "A")]
    rows = [
        landed("login", user_id=user, ip_address=address) for user, address in logins
    ]
    expected = [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 1)]
    expect(queries.linked_account_groups, expected, landed_events=rows)


def test_failure_at_same_timestamp_as_success_counts_as_recovered(expect):
    rows = [
        *[landed(event_type, order_id="a") for event_type in (PAID, FAILED)],
        *[landed(PAID, order_id="b")] * 2,
        landed(FAILED, order_id="b", timestamp=at(TICK)),
        *[landed(PAID, order_id="c", event_id=event_id) for event_id in ("", "x")],
        landed(FAILED, order_id="d"),
    ]
    expected = [
        ("a", 1, 1, at(), at(), "recovered"),
        ("b", 1, 1, at(), at(), "paid"),
        ("c", 2, 0, at(), at(), "charged_twice"),
        ("d", 0, 1, at(), None, "failed"),
    ]
    expect(queries.order_payment_outcomes, expected, landed_events=rows)


def test_null_and_empty_payment_methods_are_grouped_separately(expect):
    duplicate = event(FAILED, amount=2.0)
    events = [
        duplicate,
        duplicate,
        event(PAID),
        event(FAILED, payment_method="", failure_reason="x"),
    ]
    expected = [(None, None, 1, 1, 2.0, 2, 0.5), ("", "x", 1, 1, 0.0, 1, 1.0)]
    expect(
        queries.payment_failure_breakdown,
        expected,
        topic_messages=make_message_rows(events),
    )


def test_cart_rate_is_null_for_product_without_views(expect):
    views = [landed(product_id="P", category=name) for name in ("b", "a", "", "")]
    cart_adds = [landed(ADD, product_id="P", quantity=-1), landed(ADD, product_id="Q")]
    expected = [("P", "a", 4, 1, 1, -1, 0.25), ("Q", None, 0, 0, 1, 0, None)]
    expect(
        queries.product_performance,
        expected,
        landed_events=[*views, views[0], *cart_adds],
    )


def test_reverted_price_starts_new_period(expect):
    prices = [(0, 5.0), (0, 9.0), (1, 5.0), (20, 0.0), (30, 6.0), (31, 5.0)]
    rows = [
        landed(ADD, product_id="P", timestamp=at(minute), price=p)
        for minute, p in prices
    ]
    periods = [(at(), at(30), 5.0, 2), (at(30), at(31), 6.0, 1), (at(31), None, 5.0, 1)]
    expect(
        queries.product_price_history,
        [("P", *period) for period in periods],
        landed_events=rows,
    )


def test_product_pair_requires_at_least_two_baskets(expect):
    baskets = {"1": "AAB", "2": "ABC", "3": "A", "4": "C", "": "AC"}
    rows = [
        landed(ADD, session_id=s, product_id=p)
        for s, items in baskets.items()
        for p in items
    ]
    expect(
        queries.products_carted_together,
        [("A", "B", 2, 2 / 3, 4 / 3)],
        landed_events=rows,
    )


def test_referrer_attribution_window_is_exactly_168_hours(expect):
    events = [
        *[
            event(user_id=1, referrer=name, timestamp=at(days=-7))
            for name in ("search", "ads")
        ],
        event(user_id=2, referrer="email", timestamp=at(-TICK, days=-7)),
        event(user_id=3, referrer="homepage"),
        *[event(PAID, user_id=user, amount=float(user)) for user in (1, 2, 3)],
    ]
    expected = [("ads", 1, 1, 1.0), (None, 1, 1, 2.0), ("homepage", 1, 1, 3.0)]
    expect(
        queries.revenue_by_last_referrer,
        expected,
        topic_messages=make_message_rows(events),
    )


def test_shipping_region_uses_latest_checkout_as_of_payment(expect):
    events = [
        event("checkout", cart_id="c", shipping_address={"state": "A", "city": "a"}),
        event("checkout", cart_id="c", shipping_address={"state": 12.0}),
        event(
            "checkout", cart_id="c", shipping_address={"state": "C"}, timestamp=at(TICK)
        ),
        *[event(PAID, cart_id=cart, amount=4.0) for cart in ("c", "other")],
    ]
    expected = [("12.0", None, 1, 1, 4.0), (None, None, 1, 1, 4.0)]
    expect(
        queries.revenue_by_shipping_region,
        expected,
        topic_messages=make_message_rows(events),
    )


def test_session_takes_lowest_user_id_among_earliest_events(expect):
    view = landed(user_id=5, product_id="P")
    rows = [
        view,
        view,
        landed(ADD, user_id=4),
        landed(PAID, user_id=1, timestamp=at(days=9)),
    ]
    expected = [("s1", 4, 3, at(), at(days=9), 3, 1, 1, 1, True)]
    expect(
        queries.session_summary, expected, landed_events=[*rows, landed(session_id="")]
    )


def test_top_ten_products_break_ties_by_product_id(expect):
    rows = [landed(product_id=name, category="c") for name in "ABCDEFGHIJKA"]
    rows.append(landed(product_id="K", category="c", user_id=8))
    ranked = [
        (rank, name, 1 + (name == "K")) for rank, name in enumerate("KABCDEFGHI", 1)
    ]
    expected = [(MONDAY, "c", *entry) for entry in ranked]
    expect(queries.top_products_by_category, expected, landed_events=rows)


def test_search_terms_normalize_only_case_and_surrounding_spaces(expect):
    events = [event(search_query=term) for term in (" ÉTÉ ", "\tété", "  ")]
    events.append(event(search_query="été", duration_seconds=3))
    expected = [(1, "été", 1, 2, 3.0), (2, "\tété", 1, 1, None)]
    expect(queries.top_search_terms, expected, topic_messages=make_message_rows(events))


def test_cohort_week_ends_on_sunday_at_midnight(expect):
    visits = [(1, at(-TICK, days=1.5)), (1, at(days=1.5)), (2, at())]
    rows = [landed(user_id=user, timestamp=timestamp) for user, timestamp in visits]
    expected = [(MONDAY, 0, 2, 2, 1.0), (MONDAY, 1, 1, 2, 0.5)]
    expect(queries.weekly_cohort_retention, expected, landed_events=rows)


def test_cart_add_is_assigned_to_next_order_for_its_cart(expect):
    cart_adds = [("P", 1, -9), ("Q", 3, 0), ("R", 0, 0), ("P", 2, TICK), ("S", 1, 61)]
    payments = [("a", 8.0, 0), ("a", 99.0, 1), ("b", 5.0, 60), ("c", 7.0, 60)]
    events = [
        event(
            ADD,
            cart_id="c",
            product_id=product,
            quantity=units,
            price=1.0,
            timestamp=at(minute),
        )
        for product, units, minute in cart_adds
    ] + [
        event(PAID, cart_id="c", order_id=o, amount=a, timestamp=at(m))
        for o, a, m in payments
    ]
    expected = [
        ("a", "P", 7, at(), 1, 1.0, 2.0),
        ("a", "Q", 7, at(), 3, 3.0, 6.0),
        ("b", "P", 7, at(60), 2, 2.0, 5.0),
        ("c", None, 7, at(60), 0, 0.0, 7.0),
    ]
    expect(
        queries.build_order_lines, expected, topic_messages=make_message_rows(events)
    )
