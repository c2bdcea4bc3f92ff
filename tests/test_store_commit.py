"""Committed attempts: readers never see an attempt without its marker."""

import tempfile

from amplicount.sources import store

SCHEMA = "sample_id string, barcode string, count bigint"


def test_unmarked_attempt_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="store-")
    good = spark.createDataFrame([("s1", "AC", 2)], SCHEMA)
    a1 = store.new_attempt(root)
    store.commit_attempt(spark, a1, good, good)
    # An attempt that died before its marker: data and done list, no marker.
    partial = spark.createDataFrame([("s2", "GG", 9)], SCHEMA)
    a2 = store.new_attempt(root)
    partial.write.partitionBy("sample_id").parquet(f"{a2}/data")
    partial.select("sample_id").write.parquet(f"{a2}/done")
    assert [a.rsplit("/", 1)[-1] for a in store.committed_attempts(spark, root)] == [a1.rsplit("/", 1)[-1]]
    rows = sorted(tuple(r) for r in store.read_committed(spark, root, SCHEMA).collect())
    assert rows == [("s1", "AC", 2)]
    assert [r.sample_id for r in store.done_samples(spark, root).collect()] == ["s1"]


def test_sample_of_two_overlapping_runs_appears_once(spark):
    root = tempfile.mkdtemp(prefix="store-")
    both = [store.new_attempt(root) for _ in range(2)]
    done = spark.createDataFrame([("s1",), ("s2",), ("s3",)], "sample_id string")
    # Made-up counts: the second run found nothing in s3, and the first run didn't do s2.
    store.commit_attempt(spark, both[1], spark.createDataFrame([("s1", "AC", 3), ("s2", "GG", 1)], SCHEMA), done)
    store.commit_attempt(spark, both[0], spark.createDataFrame([("s1", "AC", 2), ("s1", "TT", 1), ("s3", "CC", 1)], SCHEMA), done.where("sample_id != 's2'"))
    assert sorted(tuple(r) for r in store.read_committed(spark, root, SCHEMA).collect()) == [("s1", "AC", 3), ("s2", "GG", 1)]


def test_incremental_run_adds_only_new_samples(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from amplicount.plans import incremental as INC
    from amplicount.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    root = tempfile.mkdtemp(prefix="incr2-")
    samples = sorted(r.sample_id for r in t.sample_sheet.select("sample_id").distinct().collect())
    INC.incremental_run(t.sample_sheet.where(F.col("sample_id") == samples[0]), t.seq_reads, t.constructs, root)
    INC.incremental_run(t.sample_sheet, t.seq_reads, t.constructs, root)
    INC.incremental_run(t.sample_sheet, t.seq_reads, t.constructs, root)  # nothing new: no attempt
    attempts = store.committed_attempts(spark, f"{root}/freqs")
    assert len(attempts) == 2
    second = sorted(r.sample_id for r in spark.read.parquet(f"{attempts[1]}/done").collect())
    assert samples[0] not in second and second
