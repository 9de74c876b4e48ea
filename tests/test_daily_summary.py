"""The stored daily summary follows deliveries in any order, and each counts once."""

from __future__ import annotations

from pyspark.sql import functions as F

from playlens.operators.enrich import REPORT_AS_OF, enrich
from playlens.operators.summary import DailySummary
from playlens.operators.views import daily_listening
from playlens.sources.tables import read_listen_records


def test_late_and_repeated_deliveries_give_the_same_summary(spark, data_root, workdir):
    rows = enrich(read_listen_records(spark, f"{data_root}/odd"), REPORT_AS_OF).persist()
    days = sorted(day for day, in rows.select("run_date").distinct().collect())
    early, late = F.col("run_date") < F.lit(days[len(days) // 2]), F.col("run_date") >= F.lit(days[len(days) // 2])
    deliveries = {"early": rows.where(early), "late": rows.where(late), "nothing": rows.limit(0)}
    summary = DailySummary(spark, workdir)
    for name in ("late", "nothing", "early", "late"):
        summary.take_in(deliveries[name], name)
    want = sorted(map(str, daily_listening(rows).collect()))
    assert want and sorted(map(str, summary.read().collect())) == want
    # Another session finds the same table.
    assert sorted(map(str, DailySummary(spark, workdir).read().collect())) == want
