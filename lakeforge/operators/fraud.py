"""Fraud features, labels, rules and pattern detectors over card transactions.

Per-transaction features look at the card holder's (or merchant's) trailing
time frame. They are computed with the bucketed frames of
:mod:`lakeforge.operators.sequence`, so a marketplace merchant or a very
active card holder is spread over many tasks instead of one. Entity-level
features are partial aggregates joined back to the transactions.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.functions import safe_ratio
from lakeforge.operators.graph import connected_components
from lakeforge.operators.keys import join_lookup
from lakeforge.operators.sequence import (
    DAY_US,
    HOUR_US,
    time_bucket,
    with_previous,
    with_trailing_frame,
    with_trailing_sums,
)
from lakeforge.operators.stats import exact_quantiles, single_row
from lakeforge.session import checkpointed

# Merchant categories treated as high risk.
HIGH_RISK_CATEGORIES = ("casino", "gambling", "adult_content")

# Outcome sources from most to least trusted.
SOURCE_PRIORITY = ("chargeback", "user_confirmation", "case_investigation", "pattern_analysis")

TS = "transaction_timestamp"


def unique_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction id (repeated deliveries are identical)."""
    return txns.dropDuplicates(["transaction_id"])


def high_risk(category: Column) -> Column:
    return F.coalesce(category.isin(list(HIGH_RISK_CATEGORIES)), F.lit(False))


def trusted_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per transaction: the outcome of the most trusted source (latest report
    within it, ties to the larger outcome id), and whether its outcomes disagree.

    Outcomes still under review (NULL is_fraud) and unknown sources are left
    out. One partial aggregate per transaction id.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in SOURCE_PRIORITY]), F.col("outcome_source"))
    usable = outcomes.filter(F.col("is_fraud").isNotNull() & (rank > 0)).withColumn("_rank", rank)
    order = F.struct((-F.col("_rank")).alias("r"), F.col("reported_at"), F.col("outcome_id"))
    picked = usable.groupBy("transaction_id").agg(
        F.max_by(F.struct("is_fraud", "outcome_source", "reported_at"), order).alias("_o"),
        (F.min(F.col("is_fraud").cast("int")) != F.max(F.col("is_fraud").cast("int"))).alias("conflicting"),
    )
    return picked.select(
        "transaction_id",
        F.col("_o.is_fraud").cast("int").alias("label"),
        F.col("_o.outcome_source").alias("label_source"),
        F.col("_o.reported_at").alias("reported_at"),
        "conflicting",
    )


def labelled(txns: DataFrame, outcomes: DataFrame, how: str = "inner") -> DataFrame:
    """Distinct transactions with their trusted label (``how='left'`` keeps unlabelled ones)."""
    labels = trusted_outcomes(outcomes).select("transaction_id", "label")
    return unique_transactions(txns).join(labels, "transaction_id", how)


# ---------------------------------------------------------------------------
# Trailing-frame features


def frame_stats(
    txns: DataFrame,
    key: str,
    frame_us: int,
    prefix: str,
    include_current: bool = True,
) -> DataFrame:
    """Count and non-NULL amount total, mean, max and min over each
    transaction's trailing frame of the same ``key``."""
    amount = F.col("amount").cast("double")
    framed = with_trailing_frame(
        txns,
        [key],
        TS,
        frame_us,
        {
            f"{prefix}count": ("count", F.lit(1)),
            f"{prefix}total": ("sum", amount),
            "_amounts": ("count", amount),
            f"{prefix}max": ("max", amount),
            f"{prefix}min": ("min", amount),
        },
        include_current=include_current,
    )
    return framed.withColumn(f"{prefix}avg", F.try_divide(f"{prefix}total", "_amounts")).drop("_amounts")


def user_stats(txns: DataFrame, frame_us: int = DAY_US) -> DataFrame:
    """Per transaction: the card holder's count and amount statistics over the trailing 24 hours."""
    framed = frame_stats(unique_transactions(txns), "user_id", frame_us, "_u")
    return framed.select(
        "transaction_id",
        "user_id",
        TS,
        F.col("_ucount").cast("long").alias("tx_count_24h"),
        F.col("_utotal").alias("total_amount_24h"),
        F.col("_uavg").alias("avg_amount_24h"),
        F.col("_umax").alias("max_amount_24h"),
        F.col("_umin").alias("min_amount_24h"),
    )


def merchant_snapshot(txns: DataFrame, merchants: DataFrame, as_of: Column, frame_us: int = DAY_US) -> DataFrame:
    """Every merchant's count and mean amount over the frame before ``as_of``; 0 when idle."""
    start = F.timestamp_micros(F.unix_micros(as_of) - F.lit(frame_us))
    window = unique_transactions(txns).filter((F.col(TS) >= start) & (F.col(TS) < as_of))
    stats = window.groupBy("merchant_id").agg(
        F.count("*").alias("_n"), F.avg(F.col("amount").cast("double")).alias("_avg")
    )
    known = merchants.select("merchant_id", F.lit(True).alias("known"))
    joined = known.join(stats, "merchant_id", "full_outer")
    return joined.select(
        "merchant_id",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce(F.col("_n").cast("double"), F.lit(0.0)).alias("merchant_transaction_count"),
        F.coalesce(F.col("_avg"), F.lit(0.0)).alias("merchant_avg_amount"),
    )


def behaviour_profile(txns: DataFrame, as_of: Column, frame_us: int = DAY_US) -> DataFrame:
    """Per card holder active in the frame before ``as_of``: time slots, places and latest hour."""
    start = F.timestamp_micros(F.unix_micros(as_of) - F.lit(frame_us))
    window = unique_transactions(txns).filter((F.col(TS) >= start) & (F.col(TS) < as_of))
    agg = window.groupBy("user_id").agg(
        F.count_distinct(F.hour(TS), F.dayofweek(TS)).alias("unique_hours"),
        (F.count_distinct("location") + F.max(F.col("location").isNull().cast("int"))).alias("unique_locations"),
        F.max(F.hour(TS)).alias("peak_transaction_hour"),
    )
    return agg.select(
        "user_id",
        F.col("unique_hours").cast("long").alias("unique_hours"),
        F.col("unique_locations").cast("long").alias("unique_locations"),
        F.when(F.col("unique_locations") == 1, 1.0).otherwise(0.5).alias("transaction_consistency"),
        F.col("peak_transaction_hour").cast("int").alias("peak_transaction_hour"),
    )


def network_features(txns: DataFrame, outcomes: DataFrame) -> DataFrame:
    """User-merchant graph features per pair that occurs.

    The distinct pairs are the graph's edges; user and merchant degrees and
    the merchant's fraud rate are partial aggregates joined back per pair.
    """
    base = labelled(txns, outcomes, "left").withColumn("_fraud", F.coalesce(F.col("label"), F.lit(0)))
    pairs = base.select("user_id", "merchant_id").distinct()
    users = pairs.groupBy("user_id").agg(F.count("*").alias("user_merchant_frequency"))
    merchants = pairs.groupBy("merchant_id").agg(F.count("*").alias("merchant_customer_base_size"))
    rates = base.groupBy("merchant_id").agg((F.sum("_fraud") / F.count("*")).alias("merchant_fraud_rate"))
    out = pairs.join(users, "user_id").join(merchants, "merchant_id").join(rates, "merchant_id")
    return out.select(
        "user_id",
        "merchant_id",
        F.col("user_merchant_frequency").cast("long").alias("user_merchant_frequency"),
        F.col("merchant_customer_base_size").cast("long").alias("merchant_customer_base_size"),
        F.col("merchant_fraud_rate").cast("double").alias("merchant_fraud_rate"),
        (F.col("merchant_fraud_rate") * F.col("user_merchant_frequency")).alias("network_risk_score"),
    )


def velocity_features(txns: DataFrame) -> DataFrame:
    """Counts over one and 24 hours; merchants, amount and places over 24 hours."""
    unique = unique_transactions(txns).select("transaction_id", "user_id", "merchant_id", "location", "amount", TS)
    hour = with_trailing_sums(unique, ["user_id"], TS, HOUR_US, {"count_1h": F.lit(1)})
    day = with_trailing_frame(
        hour,
        ["user_id"],
        TS,
        DAY_US,
        {
            "count_24h": ("count", F.lit(1)),
            "_merchants": ("distinct", F.col("merchant_id")),
            "amount_24h": ("sum", F.col("amount").cast("double")),
            "_places": ("distinct", F.col("location")),
        },
    )
    return day.select(
        "transaction_id",
        F.col("count_1h").cast("long").alias("count_1h"),
        F.col("count_24h").cast("long").alias("count_24h"),
        F.col("_merchants").cast("long").alias("merchants_24h"),
        "amount_24h",
        F.col("_places").cast("long").alias("locations_24h"),
    )


def _mode(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Most frequent non-NULL value per key, ties to the smallest (two partial aggregates)."""
    counts = df.select(key, value.alias("_v")).filter(F.col("_v").isNotNull()).groupBy(key, "_v").agg(
        F.count("*").alias("_c")
    )
    top = counts.groupBy(key).agg(F.max("_c").alias("_m"))
    return (
        counts.join(top, key)
        .filter(F.col("_c") == F.col("_m"))
        .groupBy(key)
        .agg(F.min("_v").alias(name))
    )


def entity_profiles(txns: DataFrame) -> DataFrame:
    """Per card holder: amount distribution, main place, busiest hour and shares."""
    unique = unique_transactions(txns)
    amount = F.col("amount").cast("double")
    base = unique.groupBy("user_id").agg(
        F.count("*").alias("tx_count"),
        F.avg(amount).alias("amount_mean"),
        F.stddev_pop(amount).alias("amount_std"),
        F.avg(F.dayofweek(TS).isin(1, 7).cast("double")).alias("weekend_share"),
        F.avg(high_risk(F.col("merchant_category")).cast("double")).alias("high_risk_share"),
        F.count_distinct("merchant_id").alias("merchants"),
    )
    quantiles = exact_quantiles(unique, "amount", {"amount_median": 0.5, "amount_p95": 0.95}, ["user_id"]).drop("n")
    place = _mode(unique, "user_id", F.col("location"), "main_location")
    hour = _mode(unique, "user_id", F.hour(TS), "busiest_hour")
    out = base.join(quantiles, "user_id", "left").join(place, "user_id", "left").join(hour, "user_id", "left")
    return out.select(
        "user_id",
        F.col("tx_count").cast("long").alias("tx_count"),
        "amount_mean",
        "amount_median",
        "amount_std",
        "amount_p95",
        "main_location",
        F.col("busiest_hour").cast("int").alias("busiest_hour"),
        "weekend_share",
        "high_risk_share",
        F.col("merchants").cast("long").alias("merchants"),
    )


def user_merchant_profiles(txns: DataFrame) -> DataFrame:
    """Per card holder and merchant: number of payments, first payment date and mean amount."""
    return unique_transactions(txns).groupBy("user_id", "merchant_id").agg(
        F.count("*").alias("transaction_count"),
        F.to_date(F.min(TS)).alias("first_transaction_date"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
    )


# ---------------------------------------------------------------------------
# Scoring features and rules


def history_features(txns: DataFrame, frame_us: int = DAY_US) -> DataFrame:
    """Per distinct transaction: its prior user and merchant history in [t - 24 h, t).

    Adds _uh_count, _uh_avg (user), _mh_count, _mh_avg (merchant) and
    _prev_ts, _prev_location (the user's latest history transaction).
    """
    # Both frames measure their rows before they read them.
    unique = checkpointed(unique_transactions(txns))
    amount = F.col("amount").cast("double")
    totals = {"count": ("count", F.lit(1)), "sum": ("sum", amount), "amounts": ("count", amount)}
    latest = F.struct(F.col(TS).alias("ts"), F.col("transaction_id").alias("id"), F.col("location").alias("loc"))
    user = with_trailing_frame(
        unique,
        ["user_id"],
        TS,
        frame_us,
        {**{f"_u_{n}": a for n, a in totals.items()}, "_last": ("max", latest)},
        include_current=False,
    )
    both = with_trailing_frame(
        user, ["merchant_id"], TS, frame_us, {f"_m_{n}": a for n, a in totals.items()}, include_current=False
    )
    return both.select(
        *unique.columns,
        F.col("_u_count").alias("_uh_count"),
        F.try_divide("_u_sum", "_u_amounts").alias("_uh_avg"),
        F.col("_m_count").alias("_mh_count"),
        F.try_divide("_m_sum", "_m_amounts").alias("_mh_avg"),
        F.col("_last.ts").alias("_prev_ts"),
        F.col("_last.loc").alias("_prev_location"),
    )


def scoring_features(hist: DataFrame) -> DataFrame:
    """The six model inputs, with the fixed fallback when either history is empty.

    A NULL amount makes the ratio to the card holder's mean NULL only where
    there is a mean to compare with.
    """
    amount = F.col("amount").cast("double")
    fallback = (F.col("_uh_count") == 0) | (F.col("_mh_count") == 0)
    user_mean = F.col("_uh_avg")
    no_mean = F.coalesce(user_mean == 0, F.lit(True))
    return hist.withColumns(
        {
            "transaction_amount": amount,
            "user_transaction_count": F.when(fallback, 0.0).otherwise(F.col("_uh_count").cast("double")),
            "merchant_avg_amount": F.when(fallback, 0.0).otherwise(F.coalesce(F.col("_mh_avg"), F.lit(0.0))),
            "amount_vs_user_avg": F.when(fallback | no_mean, F.lit(0.0)).otherwise(amount / user_mean),
            "transaction_velocity": F.when(fallback, 0.0).otherwise(F.col("_uh_count").cast("double") / 24.0),
            "time_of_day": F.when(fallback, 12.0).otherwise(F.hour(TS).cast("double")),
        }
    )


FEATURE_COLUMNS = (
    "transaction_amount",
    "user_transaction_count",
    "merchant_avg_amount",
    "amount_vs_user_avg",
    "transaction_velocity",
    "time_of_day",
)


def fraud_rules(hist: DataFrame, travel_us: int = 30 * 60 * 1_000_000) -> DataFrame:
    """``rules_triggered`` and ``rule_flag`` from the prior 24-hour history.

    Rules, in order: unusual_amount, high_velocity, high_risk_merchant,
    impossible_travel. 'none' when the history is empty or nothing fires,
    'error' when the amount is missing against a positive history mean.
    """
    amount = F.col("amount").cast("double")
    mean = F.col("_uh_avg")
    fired = F.concat_ws(
        "|",
        F.when((mean > 0) & (amount / mean > 10), F.lit("unusual_amount")),
        F.when(F.col("_uh_count") > 20, F.lit("high_velocity")),
        F.when(high_risk(F.col("merchant_category")), F.lit("high_risk_merchant")),
        F.when(
            (F.unix_micros(TS) - F.unix_micros("_prev_ts") < travel_us)
            & ~F.col("_prev_location").eqNullSafe(F.col("location")),
            F.lit("impossible_travel"),
        ),
    )
    rules = (
        F.when(F.col("_uh_count") == 0, F.lit("none"))
        .when(amount.isNull() & (mean > 0), F.lit("error"))
        .when(fired == "", F.lit("none"))
        .otherwise(fired)
    )
    return hist.withColumn("rules_triggered", rules).withColumn(
        "rule_flag", F.when(F.col("rules_triggered") == "none", 0).otherwise(1)
    )


def apply_score(scored: DataFrame, probability: Column) -> DataFrame:
    """Boost flagged transactions by 0.2 (at most 1); label and risk level."""
    p = F.coalesce(probability, F.lit(0.5))
    boosted = F.when(F.col("rule_flag") == 1, F.least(p + 0.2, F.lit(1.0))).otherwise(p)
    return scored.withColumn("fraud_probability", boosted).withColumns(
        {
            "is_fraud": (F.col("fraud_probability") > 0.5).cast("int"),
            "risk_level": F.when(F.col("fraud_probability") < 0.3, "low")
            .when(F.col("fraud_probability") < 0.7, "medium")
            .otherwise("high"),
        }
    )


def prediction_confidence(probability: Column) -> Column:
    """Distance of a probability from the undecided 0.5, scaled to [0, 1]."""
    return F.lit(2.0) * F.abs(probability - F.lit(0.5))


def enrich_predictions(preds: DataFrame, model_version: str) -> DataFrame:
    """Processing time, the model's version and a prediction id (the transaction id)."""
    return preds.withColumns(
        {
            "processing_timestamp": F.current_timestamp(),
            "model_version": F.lit(model_version),
            "prediction_id": F.col("transaction_id"),
            "confidence": prediction_confidence(F.col("fraud_probability")),
        }
    )


def confusion(pred: Column, label: Column, df: DataFrame) -> DataFrame:
    """tp, fp, tn, fn and accuracy, precision, recall and F1 (0 on an empty denominator)."""
    counts = df.agg(
        F.count_if((pred == 1) & (label == 1)).alias("tp"),
        F.count_if((pred == 1) & (label == 0)).alias("fp"),
        F.count_if((pred == 0) & (label == 0)).alias("tn"),
        F.count_if((pred == 0) & (label == 1)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return counts.select(
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")],
        safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


# ---------------------------------------------------------------------------
# Decisions and patterns


def layered_decision(txns: DataFrame, limit: float = 10_000.0) -> DataFrame:
    """Approve, review or decline from 24-hour spend, category change,
    off-peak time and a first visit to the merchant."""
    unique = unique_transactions(txns)
    order = [TS, "transaction_id"]
    prev_user = with_previous(unique, ["user_id"], order, ["merchant_category"], time_bucket(TS, DAY_US))
    prev_pair = with_previous(
        prev_user, ["user_id", "merchant_id"], order, ["transaction_id"], time_bucket(TS, DAY_US), prefix="_pair_"
    )
    over = F.coalesce(F.col("_spend") > limit, F.lit(False))
    change = F.coalesce(F.col("merchant_category") != F.col("prev_merchant_category"), F.lit(False))
    off_peak = ~F.hour(TS).between(9, 17)
    new_merchant = F.col("_pair_transaction_id").isNull()
    spend = with_trailing_sums(prev_pair, ["user_id"], TS, DAY_US, {"_spend": F.col("amount").cast("double")})
    flagged = spend.select(
        "transaction_id",
        over.alias("over_10k"),
        change.alias("category_change"),
        off_peak.alias("off_peak"),
        new_merchant.alias("new_merchant"),
    )
    signals = sum((F.col(c).cast("int") for c in ("over_10k", "category_change", "off_peak", "new_merchant")), F.lit(0))
    return flagged.withColumn("signals", signals.cast("int")).withColumn(
        "decision",
        F.when(F.col("over_10k") & (F.col("category_change") | F.col("new_merchant")), "decline")
        .when(F.col("signals") >= 2, "review")
        .otherwise("approve"),
    )


def fraud_scenarios(txns: DataFrame) -> DataFrame:
    """Account takeover, card testing and split payments; one row per hit."""
    unique = unique_transactions(txns).filter(F.col("amount").isNotNull())
    order = [TS, "transaction_id"]
    prev = with_previous(unique, ["user_id"], order, [TS, "device_type", "location"], time_bucket(TS, DAY_US))
    small = (F.col("amount") > 0) & (F.col("amount") < 5)
    tests = with_trailing_sums(prev, ["user_id"], TS, HOUR_US, {"_smalls": small.cast("int")})
    split = with_trailing_sums(
        checkpointed(tests),
        ["user_id", "merchant_id"],
        TS,
        10 * 60 * 1_000_000,
        {"_run": F.lit(1), "_run_sum": F.col("amount")},
    )
    # Frames by time include later payments of the same instant; those don't come before this one.
    after = Window.partitionBy("user_id", TS).orderBy("transaction_id").rowsBetween(1, Window.unboundedFollowing)
    after_here = Window.partitionBy("user_id", "merchant_id", TS).orderBy("transaction_id").rowsBetween(1, Window.unboundedFollowing)
    nothing = F.lit(0)
    split = split.withColumns(
        {
            "_smalls": F.coalesce("_smalls", nothing) - F.coalesce(F.sum(small.cast("int")).over(after), nothing),
            "_run": F.col("_run") - F.count("*").over(after_here),
            "_run_sum": F.col("_run_sum") - F.coalesce(F.sum("amount").over(after_here), nothing),
        }
    )
    takeover = (
        (F.col("amount") > 500)
        & F.col(f"prev_{TS}").isNotNull()
        & ~F.col("device_type").eqNullSafe(F.col("prev_device_type"))
        & ~F.col("location").eqNullSafe(F.col("prev_location"))
        & (F.unix_micros(TS) - F.unix_micros(f"prev_{TS}") <= HOUR_US)
    )
    testing = (F.col("amount") > 500) & (F.col("_smalls") >= 3)
    splitting = (F.col("_run") >= 3) & (F.col("_run_sum") > 1000)
    hits = split.select(
        "transaction_id",
        "user_id",
        F.explode(
            F.array(
                F.when(takeover, F.lit("account_takeover")),
                F.when(testing, F.lit("card_testing")),
                F.when(splitting, F.lit("split_payment")),
            )
        ).alias("scenario"),
    )
    return hits.filter(F.col("scenario").isNotNull())


def ring_edges(txns: DataFrame, within_us: int = 60 * 1_000_000) -> DataFrame:
    """Links between different users paying the same high-risk merchant close in time.

    Two payments within the limit are joined by the chain of consecutive
    payments to that merchant between them, each gap within the limit, so
    linking consecutive payments gives the same components as linking all
    close pairs, without emitting every pair of a busy merchant.
    """
    risky = unique_transactions(txns).filter(high_risk(F.col("merchant_category")))
    order = [TS, "transaction_id"]
    prev = with_previous(risky, ["merchant_id"], order, [TS, "user_id"], time_bucket(TS, HOUR_US))
    close = (F.unix_micros(TS) - F.unix_micros(f"prev_{TS}") <= within_us) & (F.col("user_id") != F.col("prev_user_id"))
    return prev.filter(close).select(F.col("prev_user_id").alias("src"), F.col("user_id").alias("dst")).distinct()


def fraud_rings(txns: DataFrame) -> DataFrame:
    """Users linked through near-simultaneous payments at high-risk merchants."""
    components = connected_components(ring_edges(txns))
    sizes = components.groupBy("label").agg(F.count("*").alias("ring_size"))
    out = components.join(sizes, "label").filter(F.col("ring_size") >= 2)
    return out.select(
        F.col("node").alias("user_id"), F.col("label").alias("ring_id"), F.col("ring_size").cast("long").alias("ring_size")
    )


def similar_to_fraud(txns: DataFrame, outcomes: DataFrame, radius: float = 0.05) -> DataFrame:
    """For each non-fraud transaction, the nearest known fraud of the same category
    within ``radius`` in standardised (log amount, hour) space.

    Hours between 0 and 23 deviate by 11.5 at most, so below a radius of
    1 / 11.5 two different hours are never close and only the amount matters.
    Amounts are cut into cells as wide as the radius. A fraud in a candidate's
    own cell is close, and of each neighbouring cell the fraud at its near end
    decides, so a candidate meets three frauds at most and none is missed.
    """
    if not 0 < radius < 1 / 11.5:
        raise ValueError(f"radius must lie between 0 and {1 / 11.5:.3f}, not {radius}")
    base = labelled(txns, outcomes, "left").filter(F.col("amount").isNotNull())
    feats = base.select(
        "transaction_id",
        "merchant_category",
        F.coalesce(F.col("label") == 1, F.lit(False)).alias("_fraud"),
        F.log1p(F.abs(F.col("amount").cast("double"))).alias("_x"),
        F.hour(TS).alias("_hour"),
    )
    s = single_row(feats.agg(F.avg("_x").alias("mean"), F.stddev_pop("_x").alias("std")))
    z = (F.col("_x") - F.lit(s["mean"])) / F.lit(s["std"]) if s["std"] else F.lit(0.0)
    points = feats.withColumn("_z", z).withColumn("_cell", F.floor(F.col("_z") / F.lit(radius)))
    fraud = F.struct("_z", "transaction_id")
    ends = points.filter("_fraud").groupBy("merchant_category", "_hour", "_cell").agg(
        F.min(fraud).alias("_low"), F.max(fraud).alias("_high")
    )
    reach = F.array(
        F.struct((F.col("_cell") - 1).alias("cell"), F.col("_low").alias("fraud")),
        F.struct(F.col("_cell").alias("cell"), F.col("_high").alias("fraud")),
        F.struct((F.col("_cell") + 1).alias("cell"), F.col("_high").alias("fraud")),
    )
    near = (
        ends.select(F.col("merchant_category").alias("_fc"), F.col("_hour").alias("_fh"), F.explode(reach).alias("_r"))
        .groupBy("_fc", "_fh", F.col("_r.cell").alias("_fx"))
        .agg(F.collect_list("_r.fraud").alias("_frauds"))
    )
    same_place = (
        F.col("merchant_category").eqNullSafe(F.col("_fc"))
        & (F.col("_hour") == F.col("_fh"))
        & (F.col("_cell") == F.col("_fx"))
    )
    distances = F.transform(
        "_frauds", lambda f: F.struct(F.abs(f["_z"] - F.col("_z")).alias("distance"), f["transaction_id"].alias("id"))
    )
    matched = join_lookup(points.filter(~F.col("_fraud")), near, same_place).withColumn("_best", F.array_min(distances))
    return matched.filter(F.col("_best.distance") <= radius).select(
        "transaction_id", F.col("_best.id").alias("fraud_transaction_id"), F.col("_best.distance").alias("distance")
    )


def feature_writes(txns: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Feature-store writes: each transaction stores its amount for its card holder."""
    return unique_transactions(txns).select(
        F.col("user_id").alias("entity_id"),
        F.lit("last_amount").alias("feature_name"),
        F.col("amount").cast("double").alias("value"),
        F.col("received_at").alias("computed_at"),
        (F.col("received_at") + F.expr(f"INTERVAL {ttl_seconds} SECONDS")).alias("expires_at"),
        F.col("transaction_id").alias("source_transaction_id"),
    )


def feature_lookup(txns: DataFrame, features: DataFrame, ttl_seconds: int = 3600) -> DataFrame:
    """Each transaction's view of its card holder's last_amount at its own time,
    from the written values ``features``.

    An as-of join over time: writes and lookups of a card holder meet in one
    trailing frame of the TTL (a write is visible while computed_at <= T and
    expires_at > T); the latest visible write wins. When that is the
    transaction's own write, the write just before it is taken instead, if
    still visible.
    """
    unique = unique_transactions(txns)
    ttl_us = ttl_seconds * 1_000_000
    writes = features.filter("feature_name = 'last_amount'").select(
        F.col("entity_id").alias("user_id"),
        F.col("computed_at").alias("_t"),
        F.col("source_transaction_id").alias("transaction_id"),
        F.col("value").alias("_amt"),
    )
    writes = with_previous(
        writes, ["user_id"], ["_t", "transaction_id"], ["_t", "transaction_id", "_amt"], time_bucket("_t", DAY_US)
    )
    write_rows = writes.select(
        "user_id",
        "_t",
        F.lit(None).cast("string").alias("_own"),
        F.struct(
            F.col("_t").alias("t"), F.col("transaction_id").alias("id"), F.col("_amt").alias("amt"),
            F.col("prev__t").alias("pt"), F.col("prev_transaction_id").alias("pid"), F.col("prev__amt").alias("pamt"),
        ).alias("_w"),
    )
    lookups = unique.select(
        "user_id", F.col(TS).alias("_t"), F.col("transaction_id").alias("_own"), F.lit(None).alias("_w")
    ).withColumn("_w", F.lit(None).cast(write_rows.schema["_w"].dataType))
    both = write_rows.unionByName(lookups)
    framed = with_trailing_frame(both, ["user_id"], "_t", ttl_us - 1, {"_win": ("max", F.col("_w"))})
    looked = framed.filter(F.col("_own").isNotNull())
    own_wins = F.col("_win.id") == F.col("_own")
    prev_visible = F.unix_micros("_win.pt") > F.unix_micros("_t") - F.lit(ttl_us)
    amount = F.when(own_wins, F.when(prev_visible, F.col("_win.pamt"))).otherwise(F.col("_win.amt"))
    source = F.when(own_wins, F.when(prev_visible, F.col("_win.pid"))).otherwise(F.col("_win.id"))
    return looked.select(
        F.col("_own").alias("transaction_id"), "user_id", amount.alias("last_amount"), source.alias("source_transaction_id")
    )


def split_labels(examples: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Repeatable stratified split: within each label, the first
    ceil(share x n) examples by md5 of the id (then id) are 'test'.

    Ranks come from a range-partitioned numbering per label (no single-task
    global sort): see :func:`lakeforge.operators.keys.dense_keys`.
    """
    from lakeforge.operators.keys import dense_keys

    keyed = examples.select("transaction_id", "label", F.md5("transaction_id").alias("_h"))
    ranked = dense_keys(keyed, [F.col("label"), F.col("_h"), F.col("transaction_id")], "_pos")
    sizes = keyed.groupBy("label").agg(F.count("*").alias("_n"))
    before = sizes.select(
        "label",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
        "_n",
    )
    joined = ranked.join(F.broadcast(before), "label")
    within = F.col("_pos") - F.col("_start")
    return joined.select(
        "transaction_id",
        F.col("label").cast("int").alias("label"),
        F.when(within <= F.ceil(F.lit(test_share) * F.col("_n")), "test").otherwise("train").alias("split"),
    )
