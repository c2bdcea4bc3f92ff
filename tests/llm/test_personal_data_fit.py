"""The trees learn from every span whose form decides."""

from pyspark.sql import functions as F

from amplicount.llm import personal_data


def test_no_span_is_left_out(spark):
    # Made up for the test: many addresses, of few shapes.
    spans = spark.range(30_000).select(
        F.lit(0).alias("kind"), F.lit(True).alias("valid"), F.format_string("a%05d@site.org", "id").alias("match"),
        F.lit("mail ").alias("before"), F.lit("").alias("after"))
    rows = personal_data._training_rows(spans)
    fixed = sum(len(before) * len(own) for _, before, own in personal_data.EXAMPLES)
    assert rows.agg(F.sum("n")).first()[0] == 30_000 + fixed
    assert rows.count() <= 2 + fixed
