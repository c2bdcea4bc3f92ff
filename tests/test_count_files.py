"""Headerless per-sample count files: an exact round trip."""

import tempfile

from amplicount.sources.counts import read_count_files


def test_count_files_round_trip(spark):
    # Made-up counts for two samples, one barcode with N and one lower-case.
    rows = [("s1", "ACGT", 5), ("s1", "ACNT", 1), ("s2", "acgt", 2), ("s2", "TTTT", 7)]
    df = spark.createDataFrame(rows, "sample_id string, barcode string, count long")
    out = tempfile.mkdtemp(prefix="counts-") + "/tsv"
    df.write.partitionBy("sample_id").option("sep", "\t").option("header", "false").csv(out)
    back = read_count_files(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
