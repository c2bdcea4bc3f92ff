"""Plain readers of sequence files, and run folders on disk, for comparison."""

import csv
import gzip
import io
import os
import re
import zlib

import duckdb


def write_run_files(folder, target):
    """Writes the files of a folder's ``run_files`` table below ``target``; returns {path: bytes}."""
    files = dict(duckdb.sql(f"SELECT path, content FROM read_parquet('{folder}/run_files.parquet')").fetchall())
    for path, content in files.items():
        os.makedirs(os.path.dirname(f"{target}/{path}"), exist_ok=True)
        with open(f"{target}/{path}", "wb") as f:
            f.write(content)
    return files


def records(path, content):
    """[(read_id, seq, qual)] of a file, or None if it is rejected."""
    if path.endswith(".gz"):
        try:
            content = gzip.decompress(content)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            return None
    name = lambda title, mark: re.split(r"\s", title.decode().rstrip().removeprefix(mark), maxsplit=1)[0]
    if re.search(r"\.(fasta|fa)(\.gz)?$", path):
        cut = [r.split(b"\n") for r in re.split(b"\n(?=>)", content)] if content else []
        return None if content and content[:1] != b">" else [
            (name(title, ">"), b"".join(s.rstrip() for s in lines).decode(), None) for title, *lines in cut]
    out, f = [], io.BytesIO(content)
    while title := f.readline():
        seq, plus, qual = f.readline(), f.readline(), f.readline()
        if plus[:1] != b"+":
            return None
        out.append((name(title, "@"), seq.rstrip().decode(), qual.rstrip().decode()))
    return out


def all_records(files):
    """({path: records}, rejected paths) of all sequence files."""
    found = {p: records(p, c) for p, c in files.items() if re.search(r"\.(fastq|fq|fasta|fa)(\.gz)?$", p)}
    return {p: r for p, r in found.items() if r is not None}, {p for p, r in found.items() if r is None}


def sheet_lines(files):
    """{(sheet, id, r1, r2, construct)} of all sheets, with None for empty values."""
    return {(path, *[line[c] or None for c in ("id", "r1", "r2", "construct")])
            for path, content in files.items() if path.endswith("samples.csv")
            for line in csv.DictReader(io.StringIO(content.decode()))}
