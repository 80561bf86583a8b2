import pytest

from lakeforge.plans import fraud as plans
from lakeforge.plans import models as model_plans
from tests.oracle import assert_same

ORACLE_CASES = [
    ("user_stats", plans.USER_STATS_SQL, ()),
    ("merchant_stats", plans.MERCHANT_STATS_SQL, ()),
    ("behaviour_profile", plans.BEHAVIOUR_PROFILE_SQL, ()),
    ("network_features", plans.NETWORK_FEATURES_SQL, ()),
    ("transaction_features", plans.TRANSACTION_FEATURES_SQL, ()),
    ("velocity_features", plans.VELOCITY_FEATURES_SQL, ()),
    ("entity_profiles", plans.ENTITY_PROFILES_SQL, ()),
    ("user_merchant_profiles", plans.USER_MERCHANT_PROFILES_SQL, ()),
    ("label_feedback", plans.LABEL_FEEDBACK_SQL, ()),
    ("layered_decision", plans.LAYERED_DECISION_SQL, ()),
    ("fraud_scenarios", plans.FRAUD_SCENARIOS_SQL, ()),
    ("rule_performance", plans.RULE_PERFORMANCE_SQL, ()),
    ("feature_table", plans.FEATURE_TABLE_SQL, ()),
]


@pytest.mark.parametrize("name,sql,ignore", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
def test_fraud_jobs_match_sql(spark, sf_dir, odd_dir, name, sql, ignore):
    for tables in (sf_dir, odd_dir):
        assert_same(getattr(plans, name)(spark, tables), tables, sql, ignore=ignore, digits=6)


@pytest.mark.parametrize(
    "name,sql", [("roc_auc", plans.ROC_AUC_SQL), ("stratified_split", plans.STRATIFIED_SPLIT_SQL)]
)
def test_model_inputs_match_sql(spark, sf_dir, odd_dir, name, sql):
    for tables in (sf_dir, odd_dir):
        assert_same(getattr(model_plans, name)(spark, tables), tables, sql, digits=6)


def test_small_files_of_payments_are_scored_together(spark, small_dir, tmp_path, monkeypatch):
    """Payments in six files make one micro-batch, so their history is read once."""
    from lakeforge.plans import fraud
    from lakeforge.sources.tables import read_table

    for name, files in (("card_transactions", 6), ("fraud_outcomes", 1)):
        read_table(spark, small_dir, name).repartition(files).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(fraud, "run_dir", lambda spark, job: f"{tmp_path}/{job}")
    scored = fraud.fraud_scoring_job(spark, str(tmp_path))
    assert scored.count() == read_table(spark, small_dir, "card_transactions").select("transaction_id").distinct().count()
    assert [p.name for p in (tmp_path / "fraud_scoring/predictions").glob("batch_id=*")] == ["batch_id=0"]


def test_the_scoring_model_learns_from_saved_examples(spark, small_dir, tmp_path, monkeypatch):
    """Fitting goes over its examples many times, so their history isn't computed within it."""
    plans_seen = []
    fit = plans.ml.fit_logistic

    def watched(examples, features):
        plans_seen.append(examples._jdf.queryExecution().optimizedPlan().toString())
        return fit(examples, features)

    monkeypatch.setattr(plans.ml, "fit_logistic", watched)
    monkeypatch.setattr(plans.en, "shared_dir", lambda spark: str(tmp_path))
    plans.scoring_model(spark, small_dir)
    assert len(plans_seen) == 1 and "Window" not in plans_seen[0] and "Join" not in plans_seen[0]
