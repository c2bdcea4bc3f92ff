"""FASTQ and FASTA files, plain or gzip, as a table of reads.

``sequence_scan`` reads every sequence file below a folder. Large files are read
by several tasks: each takes a range of bytes, from the first record in it to the
first record of the next range. A gzip file can be entered where one of its
members begins, so files of many members are split as well; a file of one member is
read by one task.

FASTQ records are every four lines; only the third is checked, for its ``+``. So
where a record begins depends on all lines before it. A range starts at a line
with ``@`` that has a ``+`` two lines below, and must hold a multiple of four
lines. Where this doesn't work out, the file is read again from its beginning
by one task, which gives the same result as for a small file.

A file that is damaged, cut short or malformed is rejected whole: it gives no
reads, and is listed with the reason. Files are opened with ``pyarrow.fs``, so
local paths, HDFS and object stores work alike.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.operators.joins import small_side
from amplicount.session import local_path, stored

SUFFIXES = r"(?i)\.(fastq|fq|fasta|fa)(\.gz)?$"
READS = "path string, read_id string, comment string, seq string, qual string, reason string"
UNEVEN = "records don't begin where expected"
#: Bytes read at a time, as text and of gzip data.
BLOCK, ZIPPED = 4 << 20, 1 << 20
SPACE = b" \t\r\n\x0b\x0c"


def open_filesystem(path: str):
    """The file system of a full path, and the path in it."""
    from pyarrow import fs

    if path.startswith("file:") or ":/" not in path:
        return fs.LocalFileSystem(), local_path(path)
    return fs.FileSystem.from_uri(path)


class Rejected(Exception):
    """Why a file can't be read."""


class RejectedFilesError(RuntimeError):
    """Raised by strict reading when a file is rejected."""


@dataclass
class Place:
    """A place in a file: a byte, and in a gzip file how far into the text of the member there."""

    at: int
    inside: int = 0


def _member_from(f, at: int, end: int | None = None) -> int | None:
    """Where the first gzip member begins at or after a byte, and before ``end``."""
    f.seek(at)
    held = b""
    while end is None or at < end:
        block = f.read(BLOCK)
        held += block
        found = held.find(b"\x1f\x8b\x08")
        while found >= 0 and (end is None or at + found < end):
            f.seek(at + found)
            try:
                zlib.decompressobj(31).decompress(f.read(1 << 16))
                return at + found
            except zlib.error:
                found = held.find(b"\x1f\x8b\x08", found + 1)
        if not block:
            return None
        at, held = at + len(held) - 2, held[-2:]
        f.seek(at + 2)
    return None


def _unzipped(f, start: Place, stop: Place | None) -> Iterator[bytes]:
    """The text from ``start`` to ``stop``, or to the end of the file."""
    f.seek(start.at)
    at, skip, left, data = start.at, start.inside, None, b""
    while True:
        data = data or f.read(ZIPPED)
        while at > start.at and data and not data.strip(b"\0"):  # padding after a member
            at, data = at + len(data), f.read(ZIPPED)
        if stop and left is None and at >= stop.at:
            left = stop.inside
        if stop and (at > stop.at and left == stop.inside or not data):
            raise Rejected(UNEVEN)  # no member begins where one was found
        if not data:
            return
        member = zlib.decompressobj(31)
        while not member.eof:
            if not data and not (data := f.read(ZIPPED)):
                raise Rejected("gzip data cut short")
            try:
                text = member.decompress(data)
            except zlib.error as e:
                raise Rejected("gzip data damaged") from e
            at, data = at + len(data) - len(member.unused_data), member.unused_data
            if left is not None:
                text, left = text[:left], left - len(text)
            yield text[skip:]
            skip = max(0, skip - len(text))
            if left is not None and left <= 0:
                return


def _plain(f, start: Place, stop: Place | None) -> Iterator[bytes]:
    f.seek(start.at)
    left = None if stop is None else stop.at - start.at
    while (left is None or left > 0) and (block := f.read(BLOCK if left is None else min(BLOCK, left))):
        left = None if left is None else left - len(block)
        yield block


def _first_record(f, at: int, end: int | None, fasta: bool, gz: bool) -> Place | None:
    """The first record that can be told to begin after a byte, if any does."""
    if at == 0:
        return Place(0)
    if gz and (at := _member_from(f, at, end)) is None:
        return None
    text = b""
    for block in (_unzipped if gz else _plain)(f, Place(at), None):
        text += block
        lines, begin = text.split(b"\n"), 0
        for i, line in enumerate(lines[:-3]):
            # The first line may be the rest of one.
            if i and (line[:1] == b">" if fasta else line[:1] == b"@" and lines[i + 2][:1] == b"+"):
                return Place(at, begin) if gz else Place(at + begin)
            begin += len(line) + 1
    return None


def _fastq(text: Iterator[bytes], last: bool) -> Iterator[tuple[list[bytes], ...]]:
    """Titles, sequences and qualities, a block at a time."""
    held, number = b"", 0
    for block in text:
        lines = (held + block).split(b"\n")
        whole = (len(lines) - 1) // 4 * 4
        held = b"\n".join(lines[whole:])
        yield _checked(lines[:whole], number)
        number += whole // 4
    if held:
        lines = held.removesuffix(b"\n").split(b"\n")
        if not last:
            raise Rejected(UNEVEN)
        if len(lines) < 3:
            raise Rejected(f"record {number + 1} has no third line")
        yield _checked([*lines, b""][:4], number)


def _checked(lines: list[bytes], number: int) -> tuple[list[bytes], ...]:
    for i, line in enumerate(lines[2::4]):
        if line[:1] != b"+":
            raise Rejected(f"the third line of record {number + i + 1} doesn't begin with +")
    return lines[::4], [s.rstrip(SPACE) for s in lines[1::4]], [q.rstrip(SPACE) for q in lines[3::4]]


def _fasta(text: Iterator[bytes]) -> Iterator[tuple[list[bytes], ...]]:
    held, first = b"", True
    for block in text:
        if first and block and block[:1] != b">":
            raise Rejected("doesn't begin with >")
        first = first and not block
        *records, held = (held + block).split(b"\n>")
        yield _joined(records)
    yield _joined([held] if held else [])


def _joined(records: list[bytes]) -> tuple[list[bytes], ...]:
    cut = [r.split(b"\n") for r in records]
    return [title for title, *_ in cut], [b"".join(s.rstrip(SPACE) for s in lines) for _, *lines in cut], []


def _read_range(path: str, start: int, end: int | None) -> Iterator[dict[str, list]]:
    """The records that begin in a range of bytes; without ``end``, to the end of the file."""
    filesystem, name = open_filesystem(path)
    gz = path.lower().endswith(".gz")
    fasta = path.lower().removesuffix(".gz").endswith((".fasta", ".fa"))
    mark = ">" if fasta else "@"
    with filesystem.open_input_file(name) as f:
        first = _first_record(f, start, end, fasta, gz)
        if first is None or end is not None and first.at >= end:
            return
        stop = None if end is None else _first_record(f, end, None, fasta, gz)
        text = (_unzipped if gz else _plain)(f, first, stop)
        for titles, seqs, quals in _fasta(text) if fasta else _fastq(text, stop is None):
            names = [re.split(r"\s+", t.decode("utf-8", "replace").rstrip().removeprefix(mark), maxsplit=1) for t in titles]
            yield {"read_id": [name for name, *_ in names], "comment": [more[0] if more else None for _, *more in names],
                   "seq": [s.decode("utf-8", "replace") for s in seqs],
                   "qual": [None] * len(seqs) if fasta else [q.decode("utf-8", "replace") for q in quals]}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.string()) for c in ("path", "read_id", "comment", "seq", "qual", "reason")])
    for batch in batches:
        for file in batch.to_pylist():
            try:
                for rows in _read_range(file["uri"], file["start"], file["end"]):
                    n = len(rows["seq"])
                    yield pa.RecordBatch.from_pydict(rows | {"path": [file["path"]] * n, "reason": [None] * n}, schema)
            except Rejected as e:
                yield pa.RecordBatch.from_pylist([{"path": file["path"], "reason": str(e)}], schema)


def path_below(spark: SparkSession, folder: str, uri: Column) -> Column:
    """The part of a file's full path that follows ``folder``."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(where).toString()
    return F.substring(F.regexp_replace(uri, "^file:/+", "file:/"), len(root) + 2, 1 << 20)


def files_below(spark: SparkSession, folder: str) -> DataFrame:
    """(path, uri, length) of every file below a folder; ``path`` starts from there."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return found.select(path_below(spark, folder, F.col("path")).alias("path"), F.col("path").alias("uri"), "length")


def _scan(files: DataFrame, start: Column, end: Column, size: int) -> DataFrame:
    """Reads, and rows with only a reason, of ranges of files."""
    ranges = files.select("path", "uri", start.alias("start"), "length").withColumn("end", end).drop("length")
    n, total = files.agg(F.count("*"), F.sum("length")).first()
    tasks = max(1, (total or 0) // size, min(n + (total or 0) // size, 4 * files.sparkSession.sparkContext.defaultParallelism))
    return stored(ranges.repartition(tasks).mapInArrow(_read, READS), "sequences")


def sequence_scan(spark: SparkSession, folder: str, strict: bool = False,
                  split_size: int = 128 << 20) -> tuple[DataFrame, DataFrame]:
    """Reads (path, read_id, comment, seq, qual) and rejected files (path, reason).

    Reads files that end in .fastq, .fq, .fasta or .fa, or one of these and .gz.
    With ``strict`` a rejected file is an error.
    """
    files = files_below(spark, folder).where(F.col("path").rlike(SUFFIXES))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_size).cast("long")))
    found = _scan(files, start, F.when(F.col("start") + split_size < F.col("length"), F.col("start") + split_size), split_size)
    uneven = found.where(F.col("reason") == UNEVEN).select("path").distinct()
    if not uneven.isEmpty():
        again = _scan(files.join(uneven, "path", "left_semi"), F.lit(0).cast("long"), F.lit(None).cast("long"), split_size)
        found = found.join(F.broadcast(uneven), "path", "left_anti").union(again)
    rejected = found.where("reason is not null").groupBy("path").agg(F.min("reason").alias("reason"))
    if strict and (bad := rejected.take(20)):
        raise RejectedFilesError("rejected files, such as " + ", ".join(f"{r.path}: {r.reason}" for r in bad))
    # Few files are rejected; a shuffle by path would gather each file's reads in one task.
    reads = found.where("reason is null").join(small_side(rejected.select("path")), "path", "left_anti")
    return reads.drop("reason"), rejected
