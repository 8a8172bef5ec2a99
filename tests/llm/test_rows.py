from pyspark.sql.functions import count, spark_partition_id

from tests.support import configured
from wickline.llm.rows import join_group_aggregates

SPLIT_SMALL_PARTITIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_group_aggregate_join_splits_skewed_key_across_tasks(spark):
    df = spark.range(0, 80_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id % 1000) AS key", "sha2(string(id), 256) AS load"
    )
    with configured(spark, SPLIT_SMALL_PARTITIONS):
        joined = join_group_aggregates(
            df, df.groupBy("key").agg(count("*").alias("size")), "key"
        )
        actual = joined.withColumn("task", spark_partition_id()).toPandas()
    assert (actual["size"] == actual.groupby("key")["key"].transform("size")).all()
    assert len(actual) == 80_000
    assert actual[actual["key"] == -1]["task"].value_counts().max() < 10_000
