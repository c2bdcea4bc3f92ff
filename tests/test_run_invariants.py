"""The run's reports agree with each other and with the published files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from amplicount.operators import correct as C
from amplicount.operators import counting as N
from amplicount.plans import report as RP
from amplicount.plans.run import RunParams, run
from amplicount.sources.tables import Tables


@pytest.fixture(scope="module")
def out(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    outdir = tempfile.mkdtemp(prefix="published-") + "/run"
    o = run(t.sample_sheet, t.seq_reads, t.constructs, RunParams(strict=False, cutoffs=[2, 5]), outdir=outdir)
    o["outdir"] = outdir
    o["tables"] = t
    return o


def _d(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_funnels_agree(out):
    stages = out["barcode_stats"]
    extracted = _d(stages.where("stage = 'extracted'"), "sample_id", "num_seqs")
    passed = _d(stages.where("stage = 'filtered'"), "sample_id", "num_seqs")
    report = {r.sample_id: r for r in out["extraction_report"].collect()}
    counts = _d(out["counts"].groupBy("sample_id").agg(F.sum("count").alias("n")), "sample_id", "n")
    for s, r in report.items():
        assert r.matched == extracted[s]
        assert r.reads_in == r.matched + r.discarded
    assert {s: n for s, n in passed.items() if n} == counts


def test_correction_and_freqs_agree(out):
    stats = {r.sample_id: r for r in out["correction_stats"].collect()}
    corrected = _d(out["corrected_counts"].groupBy("sample_id").agg(F.sum("count").alias("n")), "sample_id", "n")
    for s, r in stats.items():
        assert r.nReads == r.readsUsed + r.readsExcludedLowCount + r.readsExcludedError
        assert corrected.get(s, 0) == r.readsUsed
    sums = _d(out["freqs_all"].groupBy("sample_id").agg(F.sum("freq").alias("f")), "sample_id", "f")
    assert all(abs(v - 1.0) < 1e-9 for v in sums.values())
    cut = out["freqs"]
    assert cut.where("n < cutoff").count() == 0
    uniq = {(r.sample_id, r.cutoff): r.num_uniq_bc for r in out["uniq"].collect()}
    assert uniq == {(r.sample_id, r.cutoff): r["count"] for r in cut.groupBy("sample_id", "cutoff").count().collect()}


def test_summary_and_long_form(out):
    summary = RP.summary_from_run(out)
    rows = {r.sample_id: r for r in summary.collect()}
    stats = {r.sample_id: r for r in out["correction_stats"].collect()}
    for s, r in rows.items():
        if r.total_reads:
            assert abs(r.pct_barcodes - 100.0 * r.barcodes_passed / r.total_reads) < 1e-9
        assert r.unique_barcodes == (stats[s].nUnique if s in stats else 0)
    long = RP.stats_long(summary).collect()
    assert len(long) == 6 * summary.count()
    assert RP.all_stats([summary, summary]).count() == 2 * summary.count()


def test_sample_lists_partition_the_sheet(out):
    sheet_samples = {r.sample_id for r in out["tables"].sample_sheet.select("sample_id").distinct().collect()}
    missing = {r.sample_id for r in out["missing_inputs"].collect()}
    kept = {r.sample_id for r in N.nonempty_samples(out["counts"]).collect()}
    dropped = {r.sample_id for r in out["dropped_samples"].collect()}
    assert kept.isdisjoint(dropped)
    assert kept | dropped == sheet_samples - missing


def test_published_freqs_read_back(spark, out):
    back = spark.read.option("header", "true").schema("barcode string, n long, freq double") \
        .csv(f"{out['outdir']}/freqs")
    got = sorted((r.sample_id, int(r.cutoff), r.barcode, r.n) for r in back.collect())
    want = sorted((r.sample_id, r.cutoff, r.barcode, r.n) for r in out["freqs"].collect())
    assert got == want
    log = spark.read.text(f"{out['outdir']}/run_log").collect()[0].value
    assert '"min_centroid": 2' in log and '"cutoffs": [2, 5]' in log


def test_sweep_matches_single_settings(out):
    counts = out["counts"]
    sweep = {(r.sample_id, r.min_centroid): r.nTrueBCs for r in C.correction_sweep(counts, (2,)).collect()}
    single = {(r.sample_id, 2): r.nTrueBCs for r in out["correction_stats"].collect()}
    assert sweep == single
