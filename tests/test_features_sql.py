"""Feature snapshots and as-of lookups equal their reference SQL in DuckDB."""

import pytest
from pyspark.sql import functions as F

from quayline.plans import features
from tests.compare import assert_same_rows
from tests.conftest import tables

CASES = [
    ("latest_features", features.run_latest_features, features.LATEST_FEATURES_SQL),
    ("latest_features_by_type", features.run_latest_features_by_type, features.LATEST_FEATURES_BY_TYPE_SQL),
    ("point_in_time_features", features.run_point_in_time_features, features.POINT_IN_TIME_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql):
    folder = tables(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_never_returns_a_future_row(spark):
    out = features.run_point_in_time_features(spark, tables("sf0.01"))
    assert out.where(F.col("feature_date") > F.col("event_timestamp")).count() == 0
    assert out.count() == out.select("probe_id").distinct().count()


def test_as_of_by_tenant_and_type_matches_brute_force(spark):
    import datetime as dt

    from quayline.operators.features import point_in_time_features

    # Made-up feature rows and probes, including a stale row beyond the time-to-live.
    day = dt.datetime(2026, 1, 1)
    view = spark.createDataFrame(
        [("a", day, "x", 1, 1.0, 1, None), ("a", day + dt.timedelta(days=3), "x", 2, 2.0, 2, None),
         ("a", day + dt.timedelta(days=1), "y", 5, 5.0, 5, 1.5), ("b", day - dt.timedelta(days=400), "x", 9, 9.0, 9, None)],
        "tenant_id string, event_date timestamp, event_type string, event_count long, total_amount_usd double, "
        "total_delay_days long, avg_quantity_remaining double",
    )
    probes = spark.createDataFrame(
        [(1, "a", "x", day + dt.timedelta(days=2, hours=5)), (2, "a", "y", day + dt.timedelta(days=9)),
         (3, "a", "x", day - dt.timedelta(hours=1)), (4, "b", "x", day), (5, None, "x", day)],
        "probe_id long, tenant_id string, event_type string, event_timestamp timestamp",
    )
    out = {r.probe_id: r for r in point_in_time_features(probes, view, keys=("tenant_id", "event_type")).collect()}
    rows = view.collect()
    for p in probes.collect():
        candidates = [r for r in rows if r.tenant_id == p.tenant_id and r.event_type == p.event_type
                      and r.event_date <= p.event_timestamp and r.event_date >= p.event_timestamp - dt.timedelta(days=365)]
        best = max(candidates, key=lambda r: r.event_date) if candidates else None
        assert out[p.probe_id].event_count == (best.event_count if best else None), p
