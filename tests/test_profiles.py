"""Value-profile clusters and the hourly forecast on made-up trades."""

import datetime as dt

from ticklens.operators.profiles import cluster_value_profiles, forecast_hourly_value, hourly_value_shares

SCHEMA = "Symbol string, SaleDateTime long, SaleValue double"
DAY0 = int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp())  # a Monday


def ns(day, hour, minute=0):
    return (DAY0 + day * 86400 + hour * 3600 + minute * 60) * 1_000_000_000


def test_clusters_separate_distinct_shapes(spark):
    rows = []
    for i in range(6):  # morning traders (made-up symbols)
        rows += [(f"M{i}", ns(0, 1), 100.0 + i), (f"M{i}", ns(0, 2), 50.0)]
    for i in range(6):  # evening traders
        rows += [(f"E{i}", ns(0, 20), 80.0), (f"E{i}", ns(0, 21), 120.0 + i)]
    rows.append(("Z", ns(0, 5), 0.0))  # no traded value: no shape
    shares = hourly_value_shares(spark.createDataFrame(rows, SCHEMA))
    got = {r.Symbol: r for r in cluster_value_profiles(shares, k=2).collect()}
    assert "Z" not in got
    morning = {got[f"M{i}"].Cluster for i in range(6)}
    evening = {got[f"E{i}"].Cluster for i in range(6)}
    assert len(morning) == 1 and len(evening) == 1 and morning != evening
    assert got["M0"].PeakHour == 1 and got["E0"].PeakHour == 21


def test_forecast_matches_direct_smoothing(spark):
    values = {0: {9: 10.0, 10: 5.0}, 1: {9: 20.0}, 2: {9: 40.0, 10: 1.0}, 3: {11: 7.0}}
    rows = [("A", ns(d, h, 15), v) for d, hours in values.items() for h, v in hours.items()]
    got = {r.HourOfDay: r for r in forecast_hourly_value(spark.createDataFrame(rows, SCHEMA), alpha=0.5).collect()}
    days = sorted(values)
    weights = {d: 0.5 ** (days[-1] - d) for d in days}
    for h in (9, 10, 11):
        expected = sum(weights[d] * values[d].get(h, 0.0) for d in days) / sum(weights.values())
        assert abs(got[h].ForecastSaleValue - expected) < 1e-12
        assert got[h].HistoryDays == 4
        assert got[h].ForecastDate == dt.date(2024, 7, 5)
    assert got[11].LastDayValue == 7.0 and got[9].LastDayValue == 0.0
