"""Streaming counts equal the batch answer, with re-delivered and late chunks."""

import os
import tempfile

from pyspark.sql import functions as F

from amplicount.operators.extract import exact_barcode_counts
from amplicount.operators.pairs import read_stats
from amplicount.sources.reads import read_intake
from amplicount.sources.tables import Tables
from amplicount.streaming import sample_stream as S


def _land(df, landing, name):
    df.coalesce(1).write.parquet(f"{landing}/{name}")


def test_stream_matches_batch_and_restarts(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    reads = t.seq_reads
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    days = [r.d for r in reads.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
    half = days[: max(1, len(days) // 2)]
    _land(reads.where(F.to_date("landed_at").isin(half)), landing, "c0")
    # A try of batch 0 that died before committing: made-up rows, no marker.
    junk = reads.limit(5).withColumn("seq", F.lit("ACGT"))
    junk.write.partitionBy("sample_id").parquet(f"{base}/store/records/attempt=000000000000-deadbeef/data")
    S.streaming_barcode_counts(spark, f"{landing}/*", t.sample_sheet, t.constructs, f"{base}/store")
    # later: the rest lands, plus a re-delivered copy of the first chunk
    _land(reads.where(~F.to_date("landed_at").isin(half)), landing, "c1")
    _land(reads.where(F.to_date("landed_at").isin(half)), landing, "c2")
    got = S.streaming_barcode_counts(spark, f"{landing}/*", t.sample_sheet, t.constructs, f"{base}/store")
    want = exact_barcode_counts(read_intake(reads, t.sample_sheet), t.sample_sheet, t.constructs)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # a restart with nothing new changes nothing
    again = S.streaming_barcode_counts(spark, f"{landing}/*", t.sample_sheet, t.constructs, f"{base}/store")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_stream_read_stats(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    base = tempfile.mkdtemp(prefix="stream-stats-")
    _land(t.seq_reads, f"{base}/landing", "c0")
    _land(t.seq_reads, f"{base}/landing", "c1")
    got = S.streaming_read_stats(spark, f"{base}/landing/*", t.sample_sheet, f"{base}/store")
    want = read_stats(read_intake(t.seq_reads, t.sample_sheet))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_compaction_keeps_the_answer(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    reads = t.seq_reads
    base = tempfile.mkdtemp(prefix="stream-compact-")
    landing = f"{base}/landing"
    days = [r.d for r in reads.select(F.to_date("landed_at").alias("d")).distinct().orderBy("d").collect()]
    half = days[: max(1, len(days) // 2)]
    _land(reads.where(F.to_date("landed_at").isin(half)), landing, "c0")
    _land(reads.where(F.to_date("landed_at").isin(half)), landing, "c1")
    S.streaming_barcode_counts(spark, f"{landing}/*", t.sample_sheet, t.constructs, f"{base}/store")
    S.compact(spark, f"{base}/store", S.COUNT_SCHEMA)
    _land(reads.where(~F.to_date("landed_at").isin(half)), landing, "c2")
    got = S.streaming_barcode_counts(spark, f"{landing}/*", t.sample_sheet, t.constructs, f"{base}/store")
    want = exact_barcode_counts(read_intake(reads, t.sample_sheet), t.sample_sheet, t.constructs)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    live = S._live_attempts(spark, f"{base}/store/records")
    assert "~full-" in live[0] and len(live) == 2
