import random

from lakeforge.operators.fraud import fraud_scenarios
from lakeforge.operators.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    nodes = list(range(3001))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (5000, 5001), (7, 7)], "src long, dst long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == {**dict.fromkeys(range(3001), 0), 5000: 5000, 5001: 5000}


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_payments_after_the_large_one_are_no_tests_of_the_card(spark):
    # Made-up payments, all at one instant: three small ones sort after the first large one, before the second.
    rows = [("a", 900.0), ("b", 1.0), ("c", 1.0), ("d", 1.0), ("e", 900.0)]
    txns = spark.createDataFrame(rows, "transaction_id string, amount double").selectExpr(
        "transaction_id", "'u' AS user_id", "concat('m', transaction_id) AS merchant_id", "amount", "'retail' AS merchant_category",
        "'Lyon, FR' AS location", "'web' AS device_type", "timestamp'2024-03-01 10:00:00' AS transaction_timestamp",
        "timestamp'2024-03-01 10:00:00' AS received_at",
    )
    assert [(r.transaction_id, r.scenario) for r in fraud_scenarios(txns).collect()] == [("e", "card_testing")]
