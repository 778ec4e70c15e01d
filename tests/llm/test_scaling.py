"""Test the query plan properties that scalability depends on."""

import pytest
from pyspark.sql.functions import count, spark_partition_id

from apronlog.llm import queries
from apronlog.llm.tasks import aggregate_by_key
from apronlog.session import session_settings


@pytest.mark.parametrize(
    "query", [queries.toxicity_report, queries.token_report, queries.packing_report]
)
def test_texts_are_read_once_and_not_shuffled(spark, small_data, capsys, query):
    query(spark, small_data).filter("doc_id > 0").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert (
        plan.count("ReadSchema: struct<doc_id:bigint,text:string>")
        == 1
        >= plan.count("ArrowEvalPython")
    )


def test_join_with_per_key_aggregate_splits_skewed_partition(spark):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "IF(id % 20 = 0, id, 7) AS key", "id"
    )
    with session_settings(spark, settings):
        joined_df = skewed_df.join(
            aggregate_by_key(skewed_df, "key", count("*").alias("n")), "key"
        )
        partition_ids = joined_df.withColumn("task", spark_partition_id()).toArrow()[
            "task"
        ]
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < len(partition_ids) / 4
        == 50_000
    )
