"""The duplicate report joins each sample's first landing without moving the reads."""

from amplicount.sources.reads import duplicate_read_report


def test_first_landings_are_broadcast(spark, sf001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        report = duplicate_read_report(spark.read.parquet(f"{sf001}/seq_reads.parquet"))
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
