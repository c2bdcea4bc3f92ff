"""Runs that start from sheets and read files, and corrected count files, read back from disk."""

import os

import pytest
from plain_files import all_records, sheet_lines, write_run_files

from amplicount import file_jobs, jobs
from amplicount.plans.run import RunParams, run
from amplicount.sources.samplesheet import MissingInputsError
from amplicount.sources.tables import read_table

READS = "sample_id string, read_id string, mate int, seq string, qual string, lane int, source_file string, landed_at timestamp"
SHEET = "sample_id string, r1 string, r2 string, construct string"


def usable(lines, reads, constructs, paired):
    """Sheet lines whose files and construct are there, and records of their reads."""
    sheet = [x for x in lines if x[1] in reads and (not paired or x[2] in reads) and x[3] in constructs]
    rows = [(s, i, m, seq, q, None, p, None) for s, r1, r2, _ in sheet for m, p in ((1, r1), (2, r2))
            if p and (m == 1 or paired) for i, seq, q in reads[p]]
    return sheet, rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("paired", [True, False])
def test_run_from_files(spark, folder, tmp_path, paired):
    files = write_run_files(folder, tmp_path / "in")
    constructs = read_table(spark, folder, "constructs")
    sheet, rows = usable({x[1:] for x in sheet_lines(files)}, all_records(files)[0], {r.construct for r in constructs.collect()}, paired)
    want = run(spark.createDataFrame(sheet, SHEET), spark.createDataFrame(rows, READS), constructs, RunParams(paired=paired, strict=False))["freqs"]
    got = file_jobs.run_from_files(spark, str(tmp_path / "in"), constructs, paired, outdir=str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    skipped = spark.read.option("header", "true").csv(str(tmp_path / "out/missing_inputs"))
    assert {r.sample_id for r in skipped.collect()} == {x[1] for x in sheet_lines(files)} - {s for s, *_ in sheet}
    with pytest.raises(MissingInputsError):
        file_jobs.run_from_files(spark, str(tmp_path / "in"), constructs, paired, strict=True)


def test_stats_across_runs(spark, folder, tmp_path):
    files = write_run_files(folder, tmp_path / "in")
    # The same samples once more, as a run of its own.
    (tmp_path / "in/again").mkdir()
    first = next(p for p in files if p.endswith("samples.csv"))
    (tmp_path / "in/again/samples.csv").write_bytes(files[first])
    got = file_jobs.stats_across_runs(spark, folder, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    runs = {name: sorted(tuple(r[1:]) for r in got if r.run == name) for name in {r.run for r in got}}
    assert set(runs) == {"sample_sheet", first, "again/samples.csv"}
    assert runs[first] == runs["again/samples.csv"]
    assert runs["sample_sheet"] == sorted(map(tuple, jobs.sample_summary(spark, folder).collect()))
    constructs = read_table(spark, folder, "constructs")
    reads = all_records(files)[0]
    sheet, _ = usable({x[1:] for x in sheet_lines(files)}, reads, {r.construct for r in constructs.collect()}, paired=False)
    assert {r[0]: r[1] for r in runs[first]} == {s: len({i.removesuffix("/1") for i, _, _ in reads[r1]}) for s, r1, _, _ in sheet if reads[r1]}
    assert all(r[-3:] == (None,) * 3 for r in runs[first])
    assert spark.read.option("header", "true").csv(str(tmp_path / "out/all_stats")).count() == len(got)


def test_correct_count_files(spark, folder, tmp_path):
    rows = read_table(spark, folder, "bc_tallies").collect()
    for r in rows:
        (tmp_path / "in" / r.sample_id).mkdir(parents=True, exist_ok=True)
        with open(tmp_path / "in" / r.sample_id / "counts.tsv", "a") as f:
            f.write(f"{r.barcode}\t{r['count']}\n")
    got = file_jobs.correct_count_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    want = {}
    for name, job in (("barcodes_corrected.tsv", jobs.corrected_counts), ("barcodes_corrected_low_count.tsv", jobs.corrected_with_low_count)):
        for r in sorted(job(spark, folder).collect(), key=lambda r: (-r["count"], r.barcode)):
            want.setdefault((r.sample_id, name), []).append(f"{r.barcode}\t{r['count']}")
    for r in jobs.correction_stats(spark, folder).collect():
        figures = r.asDict()
        sample = figures.pop("sample_id")
        want[sample, "correct_stats.csv"] = [",".join(figures), ",".join(map(str, figures.values()))]
    assert {(r.sample_id, r.file_name, r.line_no): r.line for r in got} == {
        (*key, i): line for key, lines in want.items() for i, line in enumerate(lines, 1)}
    for (sample, name), lines in want.items():
        assert (tmp_path / "out" / sample / name).read_text() == "".join(f"{x}\n" for x in lines)
