"""Late, repeated and corrected profile days give the versions of a full rebuild."""

from __future__ import annotations

import datetime as dt

from playlens.operators.profiles import merge_profile_days, merge_profile_history, profile_versions

DAYS = "user_id long, run_date date, user_country string, user_followers long"


def test_deliveries_in_any_order_equal_a_rebuild(spark):
    day = lambda n: dt.date(2024, 1, n)
    # Made-up profiles; the country of listener 1 changes and changes back.
    rows = [(1, day(1), "DE", 5), (1, day(2), "FR", 6), (1, day(3), "DE", 7), (1, day(5), "DE", 8),
            (2, day(1), None, 1), (2, day(4), "US", 2), (3, day(2), "JP", 9)]
    deliveries = [[rows[3], rows[4]], [rows[0], rows[2]], [rows[1], rows[5]], [rows[1]], [rows[6]]]
    known = spark.createDataFrame([], DAYS)
    history = profile_versions(known)
    for delivery in deliveries:
        delivered = spark.createDataFrame(delivery, DAYS)
        known = merge_profile_days(known, delivered)
        history = merge_profile_history(history, known, delivered)
    want = profile_versions(spark.createDataFrame(rows, DAYS))
    assert sorted(map(str, history.collect())) == sorted(map(str, want.collect()))
    assert want.count() == 6
