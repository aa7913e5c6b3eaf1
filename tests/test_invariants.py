"""Layer invariants: counts agree across bronze, silver and every report,
reports roll up into one another, and shares of a day sum to 100."""

from pyspark.sql import functions as F

from brewlake.plans import reports


def test_rollup_checks_all_pass(spark, odd):
    checks = reports.gold_rollup_check(spark, odd)
    assert checks.count() == 28 * 8
    assert checks.where(~F.col("passed")).count() == 0


def test_shares_sum_to_one_hundred(spark, odd):
    combined = reports.all_reports_one_scan(spark, odd).where(F.col("share_pct").isNotNull())
    sums = combined.groupBy("report", "dt_ingestao").agg(F.sum("share_pct").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100.0) > 1e-6).count() == 0
    within = reports.type_share_within_state(spark, odd)
    per_state = within.groupBy("dt_ingestao", "pais", "estado").agg(F.sum("pct_of_state").alias("s"))
    assert per_state.where(F.abs(F.col("s") - 100.0) > 1e-6).count() == 0
