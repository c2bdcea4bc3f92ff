"""Restartable, incremental and upsert runs; the sample sheet check."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from amplicount.plans import incremental as INC
from amplicount.plans.run import RunParams, correct_and_freq, sample_counts
from amplicount.sources import samplesheet
from amplicount.sources.counts import count_table_scan
from amplicount.sources.sinks import write_table
from amplicount.sources.tables import Tables
from counted import counted


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def test_resume_matches_uninterrupted(spark, tables):
    t = tables
    params = RunParams(strict=False)
    root = tempfile.mkdtemp(prefix="resume-")
    with pytest.raises(INC.RunInterrupted):
        INC.resumable_run(t.sample_sheet, t.seq_reads, t.constructs, root, params, stop_after="counts")
    first = INC.resumable_run(t.sample_sheet, t.seq_reads, t.constructs, root, params)
    again = INC.resumable_run(t.sample_sheet, t.seq_reads, t.constructs, root, params)
    fresh = INC.resumable_run(t.sample_sheet, t.seq_reads, t.constructs, tempfile.mkdtemp(prefix="fresh-"), params)
    assert _rows(first) == _rows(fresh) == _rows(again)


def test_incremental_equals_single_run(spark, tables):
    t = tables
    root = tempfile.mkdtemp(prefix="incr-")
    sheet = t.sample_sheet
    first_sample = sorted(r.sample_id for r in sheet.select("sample_id").distinct().collect())[0]
    INC.incremental_run(sheet.where(F.col("sample_id") == first_sample), t.seq_reads, t.constructs, root)
    stored = INC.incremental_run(sheet, t.seq_reads, t.constructs, root)
    params = RunParams(paired=False, correct=True, strict=False)
    ok, _ = INC.usable_sheet(sheet, t.seq_reads, t.constructs, params)
    once = correct_and_freq(sample_counts(t.seq_reads, ok, t.constructs, params)["counts"], params)["freqs"]
    assert _rows(stored) == _rows(once)


def test_upsert_replaces_whole_samples(spark, tables):
    t = tables
    root = tempfile.mkdtemp(prefix="upsert-")
    stored = count_table_scan(t.bc_tallies)
    INC.init_counts(spark, root, stored)
    some = sorted(r.sample_id for r in stored.select("sample_id").distinct().collect())[0]
    # Made-up incoming counts for one stored sample and one new sample.
    incoming = spark.createDataFrame([(some, "ACGT", 3), ("new_sample", "TTTT", 1)],
                                     "sample_id string, barcode string, count long")
    once = _rows(INC.upsert_counts(spark, root, incoming))
    twice = _rows(INC.upsert_counts(spark, root, incoming))
    assert once == twice
    assert [r for r in once if r[0] == some] == [(some, "ACGT", 3)]
    others = _rows(stored.where(F.col("sample_id") != some))
    assert sorted(r for r in once if r[0] not in (some, "new_sample")) == others


def test_conflicting_sheet_lines_fail(spark):
    sheet = spark.createDataFrame([("a", "x1", None, "c"), ("a", "x2", None, "c"), ("b", "y", None, "c"),
                                   ("b", "y", None, "c")],
                                  "sample_id string, r1 string, r2 string, construct string")
    with pytest.raises(Exception):
        samplesheet.samplesheet_scan(sheet).collect()
    ok = samplesheet.samplesheet_scan(sheet.where("sample_id = 'b'"), paired=False).collect()
    assert len(ok) == 1 and ok[0].r2 is None and ok[0].paired is False


def test_strict_run_stops_before_work(spark, tables):
    from amplicount.plans.run import run

    with pytest.raises(samplesheet.MissingInputsError):
        run(tables.sample_sheet, tables.seq_reads, tables.constructs, RunParams(strict=True))


def test_incoming_counts_are_computed_once(spark, tmp_path):
    df = spark.createDataFrame([("a", "ACGT", 3), ("b", "TTTT", 1)], "sample_id string, barcode string, count long")
    incoming, seen = counted(df)
    assert _rows(INC.upsert_counts(spark, str(tmp_path / "store"), incoming)) == _rows(df)
    assert seen.value == 2


def test_folders_of_a_small_table_are_written_by_several_tasks(spark, tmp_path):
    table = spark.range(40).select(F.concat(F.lit("s"), "id").alias("sample_id"), F.col("id").alias("n"))  # made up
    write_table(table, f"{tmp_path}/t", ["sample_id"])
    parts = [p.name.split("-")[1] for p in tmp_path.glob("t/sample_id=*/part-*.csv")]
    assert len(parts) == 40 and len(set(parts)) > 1
