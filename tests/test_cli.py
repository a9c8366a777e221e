"""The command line trains, serves over the file transport and runs queries."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from streamscore.__main__ import main
from streamscore.plans import clinical, topics
from streamscore.sources.artifacts import load_pipeline
from streamscore.streaming.serve import clinical_verdicts
from tests.conftest import as_rows


def test_train_then_serve_clinical(spark, small, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{small}/heart_messages.parquet", inbox / "part-0.parquet")
    model = str(tmp_path / "model")
    assert main(["train-clinical", "--tables", small, "--model", model]) == 0
    assert main(["serve-clinical", "--model", model, "--checkpoint", str(tmp_path / "ck"),
                 "--inbox", str(inbox), "--outbox", str(tmp_path / "out")]) == 0
    served = spark.read.parquet(str(tmp_path / "out" / "heartoutput"))
    batch = clinical_verdicts(topics.heart_topic(spark, small), load_pipeline(f"{model}/pipeline"))
    assert as_rows(served.collect()) == as_rows(batch.select(
        "topic", "partition", "offset", "key", F.col("verdict").alias("value")).collect())
    assert spark.read.parquet(f"{model}/profile/counts").count() > 0


def test_query_command_writes_table(spark, small, tmp_path):
    out = str(tmp_path / "split")
    assert main(["query", "heart_split", "--tables", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == clinical.load_records(spark, small).count()
