"""Approximate aggregates stay within their stated error of the exact values."""

import math

import pytest

from citylake.plans import transit
from tests.compare import duck

KEYED = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY message_id
   ORDER BY published_epoch_time DESC, received_at DESC, arriving_on_epoch_time DESC) AS rn FROM arrival_predictions) WHERE rn = 1)
SELECT route_id, list_sort(list(arriving_in_seconds)) AS v FROM k GROUP BY route_id
"""

VEHICLES = """
SELECT route_id, CAST(timezone('US/Eastern', make_timestamp(published_epoch_time * 1000) AT TIME ZONE 'UTC') AS DATE) AS d,
       count(DISTINCT vehicle) AS n
FROM arrival_predictions GROUP BY 1, 2
"""


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_vehicle_counts_within_five_percent(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    _, exact = duck(root, VEHICLES)
    want = {(r, d): n for r, d, n in exact}
    got = {(r["route_id"], r["local_date"]): r["approx_vehicles"] for r in transit.vehicles_per_route_day_approx(spark, root).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_lead_time_quantile_ranks(spark, data_dir, size):
    root = f"{data_dir}/{size}"
    _, rows = duck(root, KEYED)
    values = {r: v for r, v in rows}
    got = {r["route_id"]: r for r in transit.prediction_lead_time_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for route, v in values.items():
        n = len(v)
        assert got[route]["n"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds")):
            x = got[route][col]
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (route, q)
