"""Registry of the reports and live views available from the CLI, keyed by name."""

from collections.abc import Callable

from tillstream.analytics import (
    attribution,
    carts,
    orders,
    products,
    revenue,
    sessions,
    users,
    volumes,
)
from tillstream.audits import anomalies, content, delivery
from tillstream.models.payment_failures import predict_failures
from tillstream.models.purchases import predict_purchases
from tillstream.models.recommendations import recommend
from tillstream.models.robots import score_sessions
from tillstream.models.segments import segment_users
from tillstream.models.traffic_forecast import forecast_week
from tillstream.operators import gate
from tillstream.operators.payloads import project_typed_payload
from tillstream.sources.topics import Topic
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming import carts as live_carts
from tillstream.streaming import traffic as live_traffic
from tillstream.streaming import users as live_users
from tillstream.streaming.jobs import LiveView
from tillstream.streaming.visits import user_visits

# Report inputs are injected by parameter name: events, messages or requests.
REPORTS = {
    "count_by_event_type": volumes.count_by_event_type,
    "request_validation_errors": lambda requests: gate.validation_errors(
        gate.validate_envelope(requests)
    ),
    "request_outcome_counts": lambda requests: gate.ingest_outcomes(
        gate.validate_envelope(requests)
    ),
    "request_extra_fields": lambda requests: gate.keep_extra_fields(
        gate.accepted_requests(requests)
    ),
    "payload_logins": lambda messages: project_typed_payload(messages, "login"),
    "payload_product_views": lambda messages: project_typed_payload(
        messages, "product_view"
    ),
    "payload_cart_additions": lambda messages: project_typed_payload(
        messages, "add_to_cart"
    ),
    "payload_checkouts": lambda messages: project_typed_payload(messages, "checkout"),
    "payload_payments": lambda messages: project_typed_payload(messages, "payment"),
    "reconcile_topic_with_table": delivery.reconcile,
    "acknowledged_but_lost_requests": delivery.lost_requests,
    "gate_publish_delays": delivery.publish_delays,
    "gate_disagreement_counts": delivery.gate_disagreements,
    "repeated_event_ids": delivery.repeated_ids,
    "arrival_delay_profile": delivery.arrival_delays,
    "wrong_clock_sessions": delivery.wrong_clocks,
    "field_drift_by_type": content.field_drift,
    "mistyped_field_counts": content.mistyped_fields,
    "column_profile_by_type": content.column_profile,
    "value_rule_violations": content.rule_violations,
    "hourly_volume_anomalies": anomalies.hourly_volume_anomalies,
    "login_failure_bursts": anomalies.login_failure_bursts,
    "approx_distinct_users": lambda events: volumes.distinct_users_by_period(
        volumes.daily_user_sketches(events)
    ),
    "approx_amount_quantiles": volumes.amount_quantiles,
    "approx_hot_message_keys": volumes.hot_keys,
    "active_users_rolling": users.active_users,
    "weekly_cohort_retention": users.cohort_retention,
    "linked_account_groups": users.linked_accounts,
    "session_summary": sessions.session_summary,
    "conversion_funnel": sessions.conversion_funnel,
    "event_transition_counts": sessions.event_transitions,
    "product_performance": products.product_performance,
    "top_products_by_category": products.top_products,
    "top_search_terms": products.top_search_terms,
    "product_price_history": products.price_history,
    "products_carted_together": products.carted_together,
    "product_navigation_rank": products.navigation_rank,
    "cart_value_by_category": carts.value_by_category,
    "abandoned_carts": carts.abandoned_carts,
    "checkout_total_mismatches": carts.checkout_mismatches,
    "order_lines": orders.order_lines,
    "daily_revenue": revenue.daily_revenue,
    "customer_value_scores": revenue.customer_values,
    "order_payment_outcomes": revenue.order_outcomes,
    "payment_failure_breakdown": revenue.failure_breakdown,
    "revenue_by_last_referrer": revenue.revenue_by_last_referrer,
    "revenue_by_shipping_region": revenue.revenue_by_shipping_region,
    "referrer_removal_effect": attribution.referrer_removal_effect,
    "predict_session_purchase": predict_purchases,
    "predict_payment_failure": predict_failures,
    "recommend_products": recommend,
    "segment_users": segment_users,
    "forecast_hourly_traffic": forecast_week,
    "detect_automated_sessions": score_sessions,
}


def _make_unordered_view_factory(
    view_fn: Callable[..., LiveView],
) -> Callable[[Topic, Warehouse], LiveView]:
    return lambda topic, warehouse: view_fn(topic.stream(), warehouse)


LIVE_VIEWS = {
    "ingest_health": _make_unordered_view_factory(live_traffic.ingest_health),
    "hourly_totals": _make_unordered_view_factory(live_traffic.hourly_totals),
    "closed_window_counts": _make_unordered_view_factory(
        live_traffic.closed_window_counts
    ),
    "trending_products": _make_unordered_view_factory(live_traffic.trending_products),
    "payment_failure_alerts": live_carts.payment_failure_alerts,
    "cart_state": live_carts.cart_state,
    "checkout_payment_match": live_carts.checkout_payment_match,
    "user_visits": _make_unordered_view_factory(user_visits),
    "user_profiles": _make_unordered_view_factory(live_users.user_profiles),
    "new_and_known_users": lambda topic, warehouse: live_users.new_and_known_users(
        topic.stream(), warehouse, history=warehouse.event_table().read()
    ),
}
