"""Each job with reference SQL returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import pytest

from ridepulse.plans import demand, descriptive, dimensions, inference, patterns, places
from ridepulse.plans.sql import available, reference_sql
from tests.helpers import assert_same_rows, duck

JOBS = {
    "rides_by_pickup_tract": descriptive.rides_by_pickup_tract,
    "rides_by_dropoff_tract": descriptive.rides_by_dropoff_tract,
    "pickup_dropoff_usage": descriptive.pickup_dropoff_usage,
    "weekend_evening_total": descriptive.weekend_evening_total,
    "tip_rate_pooled": descriptive.tip_rate_pooled,
    "tip_rate_airport": descriptive.tip_rate_airport,
    "tip_band_counts": descriptive.tip_band_counts,
    "trip_listing_page": descriptive.trip_listing_page,
    "sample_trips": descriptive.sample_trips,
    "rides_by_day": descriptive.rides_by_day,
    "airport_total_mean_ci": inference.airport_total_mean_ci,
    "airport_total_ecdf": inference.airport_total_ecdf,
    "fare_trend_lines": inference.fare_trend_lines,
    "weather_reports_clean": demand.weather_reports_clean,
    "weather_hourly": demand.weather_hourly,
    "weather_daily": demand.weather_daily,
    "trip_weather_asof": demand.trip_weather_asof,
    "census_tracts": dimensions.census_tracts,
    "tract_income_demand_elasticity": inference.tract_income_demand_elasticity,
    "origin_destination_flows": places.origin_destination_flows,
    "weather_demand_lift": demand.weather_demand_lift,
    "expected_total_by_tract": inference.expected_total_by_tract,
    "fare_trend_bands": inference.fare_trend_bands,
    "unusual_demand_days": patterns.unusual_demand_days,
    "route_slowdown": patterns.route_slowdown,
    "full_demand_estimate": patterns.full_demand_estimate,
}


def test_every_sql_file_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    got = JOBS[name](spark, data_dir).toPandas()
    want = duck(data_dir).sql(reference_sql(name)).df()
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want, list(got.columns))
