"""The input check before a run: which paths and constructs count as missing."""

from amplicount.sources.samplesheet import missing_inputs


def test_missing_inputs_modes(spark):
    # Made-up sheet, read records and constructs.
    sheet = spark.createDataFrame(
        [("a", "a_R1.fq", "a_R2.fq", "c1"), ("b", "b_R1.fq", None, "c1"), ("c", None, "c_R2.fq", "c9"),
         ("a", "a_R1.fq", "a_R2.fq", "c1")],
        "sample_id string, r1 string, r2 string, construct string")
    reads = spark.createDataFrame([("a", "a_R1.fq"), ("b", "b_R1.fq"), ("c", "c_R2.fq")],
                                  "sample_id string, source_file string")
    constructs = spark.createDataFrame([("c1",)], "construct string")
    paired = sorted(tuple(r) for r in missing_inputs(sheet, reads, constructs, paired=True).collect())
    assert paired == [("a", "r2", "a_R2.fq"), ("b", "r2", None), ("c", "construct", "c9"), ("c", "r1", None)]
    single = sorted(tuple(r) for r in missing_inputs(sheet, reads, constructs, paired=False).collect())
    assert single == [("c", "construct", "c9"), ("c", "r1", None)]
