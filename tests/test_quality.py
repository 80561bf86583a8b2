import pytest
from pyspark.sql import functions as F

from lakeforge.plans import quality as plans
from tests.oracle import assert_same

ORACLE_CASES = [
    ("check_foreign_key", plans.CHECK_FOREIGN_KEY_SQL, ()),
    ("outliers_iqr", plans.OUTLIERS_IQR_SQL, ()),
    ("outliers_zscore", plans.OUTLIERS_ZSCORE_SQL, ()),
    ("duplicate_patterns", plans.DUPLICATE_PATTERNS_SQL, ()),
    ("profile_table", plans.PROFILE_TABLE_SQL, ()),
    ("profile_numeric", plans.PROFILE_NUMERIC_SQL, ()),
    ("profile_strings", plans.PROFILE_STRINGS_SQL, ()),
    ("anomaly_scan", plans.ANOMALY_SCAN_SQL, ()),
    ("check_constraints", plans.CHECK_CONSTRAINTS_SQL, ()),
    ("quality_dimensions", plans.QUALITY_DIMENSIONS_SQL, ()),
    ("quality_score", plans.QUALITY_SCORE_SQL, ()),
    ("quality_metrics", plans.QUALITY_METRICS_SQL, ()),
    ("quality_summary", plans.QUALITY_SUMMARY_SQL, ()),
    ("quality_trend", plans.QUALITY_TREND_SQL, ()),
    ("profile_distribution", plans.PROFILE_DISTRIBUTION_SQL, ()),
    ("quality_run_job", plans.QUALITY_RUN_JOB_SQL, ()),
    ("quality_alerts", plans.QUALITY_ALERTS_SQL, ("message",)),
    ("seasonal_anomalies", plans.SEASONAL_ANOMALIES_SQL, ()),
    ("forecast_anomalies", plans.FORECAST_ANOMALIES_SQL, ()),
    ("drift_report", plans.DRIFT_REPORT_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_quality_jobs_match_sql(spark, sf_dir, odd_dir, name, sql, ignore):
    for tables in (sf_dir, odd_dir):
        assert_same(getattr(plans, name)(spark, tables), tables, sql, ignore=ignore, digits=6)
