"""The warehouse's SQL reports give the rows of the jobs, in every session and for every root."""

import pytest

from citylake.plans import social, transit, warehouse

JOBS = {
    "reporting_tweets": social.tweet_report, "reporting_twitter_handles": social.twitter_handles,
    "reporting_next_scheduled_arrivals": transit.next_scheduled_arrivals, "reporting_next_predicted_arrivals": transit.next_predicted_arrivals,
    "reporting_current_arrival_delay": transit.current_arrival_delay, "reporting_route_stop_profile": transit.route_stop_profile,
    "reporting_route_trip_profile": transit.route_trip_profile,
}


def same(got, want):
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.fixture(scope="module")
def stores(spark, data_dir):
    return {size: warehouse.build_warehouse(spark, f"{data_dir}/{size}") for size in ("sf0.001", "odd")}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("report", sorted(JOBS))
def test_reports_equal_jobs(spark, data_dir, stores, report, size):
    same(stores[size].report(report), JOBS[report](spark, f"{data_dir}/{size}"))


def test_other_sessions_ask_for_other_instants(spark, data_dir, stores):
    as_of = "2024-01-16 12:30:00"
    other = spark.newSession()
    other.sql(f"USE {stores['sf0.001'].database}")
    got = other.sql(f"SELECT * FROM current_arrival_delay(TIMESTAMP '{as_of}Z')")
    want = transit.current_arrival_delay(spark, f"{data_dir}/sf0.001", as_of)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_loading_again_changes_no_count(spark, data_dir, stores):
    root = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, warehouse.load_warehouse(spark, root).collect()))
    assert first == sorted(map(tuple, warehouse.load_warehouse(spark, root).collect())) and len(first) == 16
    assert {r["database"] for r in warehouse.register_warehouse(spark, root).collect()} == {stores["sf0.001"].database}
    assert stores["odd"].database != stores["sf0.001"].database
