"""Buyers of the coming month: who is scored, and how well against what happened."""

from __future__ import annotations

import pytest
from clickstar.operators.buyers import predict_buyers, prediction_quality
from clickstar.plans.jobs import predict_next_month_buyers
from clickstar.plans.report_sql import CLEAN_ALL_MONTHS
from oracle import duckdb_rows

KNOWN = CLEAN_ALL_MONTHS + """
SELECT user_id, coalesce(bool_or(ts >= TIMESTAMP '2024-03-01' AND ts < TIMESTAMP '2024-04-01' AND event_type = 'purchase'), false),
       count(*) FILTER (ts < TIMESTAMP '2024-03-01')
FROM clean GROUP BY user_id HAVING min(ts) < TIMESTAMP '2024-03-01'"""


def chance(scored):
    """Chance that a buyer's score is higher than another shopper's, pair by pair."""
    yes, no = [s for s, bought in scored if bought], [s for s, bought in scored if not bought]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_scores_every_known_shopper_well(spark, sf001):
    got = {r.user_id: r for r in predict_next_month_buyers(spark, sf001).collect()}
    known = {user: (bought, events) for user, bought, events in duckdb_rows(KNOWN, sf001)[1]}
    assert {u: r.bought for u, r in got.items()} == {u: k[0] for u, k in known.items()}
    assert all(0 <= r.buy_probability <= 1 for r in got.values())
    ranking = chance([(r.buy_probability, r.bought) for r in got.values()])
    share = sum(r.bought for r in got.values()) / len(got)
    mean = sum(r.buy_probability for r in got.values()) / len(got)
    assert abs(mean - share) <= 0.05
    assert ranking >= chance([(events, bought) for bought, events in known.values()]) - 0.03
    quality = prediction_quality(spark.createDataFrame(list(got.values()))).first()
    assert quality.shoppers == len(got)
    assert (quality.share_bought, quality.mean_probability, quality.ranking) == pytest.approx((share, mean, ranking), abs=1e-3)


def test_odd_tables(spark, odd_tables):
    got = predict_next_month_buyers(spark, odd_tables).collect()
    assert {(r.user_id, r.bought) for r in got} == {(u, b) for u, b, _ in duckdb_rows(KNOWN, odd_tables)[1]}


def test_without_earlier_months_or_rows(spark):
    schema = "user_id string, nth int, events long, carts long, purchases long"
    one = spark.createDataFrame([("a", 2024 * 12 + 2, 5, 1, 1), ("b", 2024 * 12 + 3, 5, 1, 1)], schema)
    assert [tuple(r) for r in predict_buyers(one, 2024, 3).collect()] == [("a", 0.0, False)]
    none = predict_buyers(spark.createDataFrame([], schema), 2024, 3)
    assert none.count() == 0 and prediction_quality(none).first().ranking is None
