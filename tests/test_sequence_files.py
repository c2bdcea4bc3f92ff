"""FASTQ/FASTA files against a plain reader: ranges, gzip members, damaged and odd files."""

import gzip
import os

import pytest
from plain_files import all_records, write_run_files

from amplicount import jobs
from amplicount.sources.sequence_files import RejectedFilesError, sequence_scan


def reads_of(n):
    # Made-up reads; quality lines may start with '@' or '+'.
    for i in range(n):
        seq = ("ACGT" * 10)[: 20 + i % 7]
        yield f"@r{i} extra {i}\n{seq}\n+\n{'@+I'[i % 3] + 'I' * (len(seq) - 1)}\n"


def compared(spark, folder, files, **options):
    want, rejected = all_records(files)
    reads, bad = sequence_scan(spark, str(folder), **options)
    got = sorted((r.path, r.read_id, r.seq, r.qual or "") for r in reads.collect())
    assert got == sorted((p, i, s, q or "") for p, own in want.items() for i, s, q in own)
    assert {r.path for r in bad.collect()} == rejected
    return reads, rejected


@pytest.mark.parametrize("size", [997, 128 << 20])
def test_odd_files(spark, tmp_path, size):
    text = "".join(reads_of(300)).encode()
    cut = [text[i:i + 1500] for i in range(0, len(text), 1500)]  # members that end within a record
    fasta = b"".join(b">s%d one\nACGT  \nAC\n\nGG\n" % i for i in range(200))
    files = {
        "a/plain.fastq": text, "a/no end.fq": text[:-1], "crlf.FASTQ.fastq": text.replace(b"\n", b"\r\n"),
        "one.fastq.gz": gzip.compress(text), "many.fastq.gz": b"".join(map(gzip.compress, cut)), "padded.fq.gz": gzip.compress(text) + b"\0" * 9,
        "damaged.fastq.gz": gzip.compress(text)[:900] + b"??" + gzip.compress(text)[902:], "short.fq.gz": gzip.compress(text)[:-9],
        "late.fastq.gz": b"".join(map(gzip.compress, cut)) + b"garbage", "lost.fastq": text + b"@x\nACGT\nIIII\n" + text, "shifted.fastq": text + b"@x\nACGT\n+III\n" + text,
        "no quality.fastq": b"@x\nACGT\n+\n", "longer.fastq": b"@x\nACGT\n+\nIIIIIII\n@\tname\nA\n+more\nI\n", "blank.fastq": text + b"\n",
        "at.fastq": b"title\n@A\n+\n+I\n" * 200, "empty.fastq": b"", "empty.fa.gz": gzip.compress(b""), "w.fasta": fasta, "w.fa.gz": gzip.compress(fasta),
        "bad.fasta": b"ACGT\n" + fasta, "notes.txt": b"not reads",
    }
    for path, content in files.items():
        os.makedirs((tmp_path / path).parent, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    reads, rejected = compared(spark, tmp_path, files, split_size=size)
    assert len(rejected) >= 6
    assert {r.comment for r in reads.where("path = 'w.fasta'").collect()} == {"one"}
    with pytest.raises(RejectedFilesError, match="damaged"):
        sequence_scan(spark, f"file://{tmp_path}", strict=True)


def test_run_folder(spark, data_root, tmp_path):
    files = write_run_files(os.path.join(data_root, "sf0.01"), tmp_path)
    _, rejected = compared(spark, tmp_path, files, split_size=20_000)
    assert rejected


def test_exports_are_one_ordered_file_each(spark, sf001, tmp_path):
    back = sorted(tuple(r) for r in jobs.fastq_scan(spark, sf001, str(tmp_path / "fastq")).collect())
    clean = jobs.read_intake(spark, sf001).collect()
    assert back == sorted((r.sample_id, r.mate, r.read_id, r.seq, r.qual) for r in clean if r.qual is not None)
    jobs.fasta_export(spark, sf001, str(tmp_path / "fasta"))
    want = {}
    for r in sorted(clean, key=lambda r: r.read_id):
        want.setdefault(f"{r.sample_id}_R{r.mate}.fasta", []).append(f">{r.read_id}\n{r.seq}\n")
    got = {f.name: f.read_text() for f in (tmp_path / "fasta").iterdir() if not f.name.startswith(".")}
    assert got == {name: "".join(own) for name, own in want.items()}


def test_rejected_files_are_left_out_without_a_shuffle_of_the_reads(spark, tmp_path):
    (tmp_path / "a.fastq").write_text("".join(reads_of(3)))
    (tmp_path / "b.fastq").write_text("@r\nACGT\n")  # made up, and cut short on purpose
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reads, bad = sequence_scan(spark, str(tmp_path))
        plan = reads._jdf.queryExecution().executedPlan().toString()
        assert reads.count() == 3 and bad.count() == 1 and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
