"""Streaming jobs restarted from their checkpoint after new files land give
the batch result: no event lost, none emitted twice, sessions and gold
windows spanning both micro-batches merged."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from lakeforge.sources.tables import read_table
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def topic_in_two_files(sf_dir):
    """The message table split by arrival time into an earlier and a later part."""
    table = pq.read_table(os.path.join(sf_dir, "event_messages.parquet"))
    order = table.sort_by([("broker_time", "ascending"), ("msg_partition", "ascending"), ("msg_offset", "ascending")])
    half = order.num_rows // 2
    return order.slice(0, half), order.slice(half)


def _run_in_two_steps(spark, job, topic, tmp_path):
    """Run ``job`` on the first file, then restart it after the second lands."""
    first, second = topic
    root = tmp_path / "topic"
    folder = root / "event_messages.parquet"
    folder.mkdir(parents=True)
    root, folder, out = str(root), str(folder), str(tmp_path / "out")
    pq.write_table(first, os.path.join(folder, "part-0.parquet"))
    schema = read_table(spark, root, "event_messages").schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)

    job(spark, stream(), out)
    pq.write_table(second, os.path.join(folder, "part-1.parquet"))
    return job(spark, stream(), out)


def test_scoring_goes_on_after_a_restart(spark, sf_dir, tmp_path):
    """Two files that share payments give one prediction each, also in a second run of the job."""
    from lakeforge.plans import fraud
    from lakeforge.sources.transactions import CARD_TRANSACTION_SCHEMA

    history = read_table(spark, sf_dir, "card_transactions")
    version, model = fraud.scoring_model(spark, sf_dir)
    assert fraud.scoring_model(spark, sf_dir)[0] == version
    half = F.col("transaction_timestamp") < "2024-03-16"
    shared = history.filter(F.pmod(F.xxhash64("transaction_id"), F.lit(9)) == 0)
    for part in (history.filter(half), history.filter(~half).unionByName(shared)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/payments")
        stream = spark.readStream.schema(CARD_TRANSACTION_SCHEMA).parquet(f"{tmp_path}/payments")
        found = fraud.score_stream(spark, stream, history, version, model, f"{tmp_path}/out")
    once = fraud.fraud_scoring_job(spark, sf_dir)
    assert sorted(map(str, found.collect())) == sorted(map(str, once.collect()))
    assert found.count() == history.select("transaction_id").distinct().count()
