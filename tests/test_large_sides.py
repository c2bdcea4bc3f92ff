"""Barcodes times their keys or pieces are never broadcast, however small the stored counts are."""

from amplicount.operators import correct, known_library


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _stored(spark, tmp_path, name):
    path = str(tmp_path / name)
    spark.createDataFrame([("s", "ACGTACGT", 5), ("s", "ACGTACG", 1)], "sample_id string, barcode string, count long").write.parquet(path)
    return spark.read.parquet(path)


def test_deletion_neighbors(spark, tmp_path):
    pairs = correct.deletion_neighbors(_stored(spark, tmp_path, "counts"))
    assert "BroadcastHashJoin" not in _plan(pairs)
    assert {(r.barcode, r.neighbor) for r in pairs.collect()} == {("ACGTACGT", "ACGTACG"), ("ACGTACG", "ACGTACGT")}


def test_nearest_library_barcode(spark, tmp_path):
    found = known_library.nearest(_stored(spark, tmp_path, "counts"), _stored(spark, tmp_path, "library").where("count = 5"))
    pieces = [line for line in _plan(found).splitlines() if "Join" in line and "piece#" in line]
    assert pieces and all("SortMergeJoin" in line for line in pieces)
    assert {r.barcode: r.known for r in found.collect()} == {"ACGTACGT": "ACGTACGT", "ACGTACG": "ACGTACGT"}
