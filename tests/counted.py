"""Counting how often rows are computed."""

from pyspark.sql import functions as F


def counted(df, column="barcode"):
    """``df`` with each computed row counted, and the counter."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def see(x):
        seen.add(1)
        return x

    return df.withColumn(column, F.udf(see, "string").asNondeterministic()(column)), seen
