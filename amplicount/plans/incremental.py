"""Restartable, incremental and upsert runs over a committed store.

All three rest on one fact: a sample's results depend only on that sample.
Work is therefore recorded per sample and stage, in attempt folders that
become visible only when committed (``sources.store``):

* ``resumable_run`` — a stopped run restarts and skips samples whose stage
  output is committed; partial attempts are ignored, so no sample appears
  twice or half-written.
* ``incremental_run`` — only samples with no stored output are computed and
  appended as one committed attempt; earlier samples are untouched.
* ``upsert_counts`` — incoming per-sample counts replace whole samples of a
  stored table in a new committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.session import materialize
from amplicount.plans.run import FREQ_SCHEMA, RunParams, correct_and_freq, sample_counts, usable_sheet
from amplicount.sources import store
from amplicount.sources.samplesheet import samplesheet_scan

COUNT_SCHEMA = "sample_id string, barcode string, count bigint"


class RunInterrupted(RuntimeError):
    """Raised by ``stop_after`` to simulate a run stopped between stages."""


def _stage(spark: SparkSession, root: str, samples: DataFrame, compute, schema: str) -> DataFrame:
    """Run ``compute(todo_samples)`` for samples without a committed result."""
    done = store.done_samples(spark, root)
    todo = samples.select("sample_id").distinct().join(done, "sample_id", "left_anti")
    # Fixed once, in the shared checkpoint folder, so the computed data and
    # the completion list of this attempt name the same samples.
    todo = materialize(todo)
    if not todo.isEmpty():
        attempt = store.new_attempt(root)
        store.commit_attempt(spark, attempt, compute(todo), todo)
    return store.read_committed(spark, root, schema)


def resumable_run(sheet: DataFrame, seq_reads: DataFrame, constructs: DataFrame, root: str,
                  params: RunParams | None = None, stop_after: str | None = None) -> DataFrame:
    """Whole run whose per-sample stages survive restarts.

    Stages: 'counts' (intake to barcode counts) and 'freqs' (correction and
    frequencies). Returns the committed frequency rows.
    """
    params = params or RunParams(strict=False)
    spark = sheet.sparkSession
    ok_sheet, _ = usable_sheet(sheet, seq_reads, constructs, params)
    samples = samplesheet_scan(ok_sheet).select("sample_id")

    def counts_for(todo):
        sub = ok_sheet.join(todo, "sample_id", "left_semi")
        reads = seq_reads.join(todo, "sample_id", "left_semi")
        return sample_counts(reads, sub, constructs, params)["counts"]

    counts = _stage(spark, f"{root}/counts", samples, counts_for, COUNT_SCHEMA)
    if stop_after == "counts":
        raise RunInterrupted("stopped after counts")

    def freqs_for(todo):
        return correct_and_freq(counts.join(todo, "sample_id", "left_semi"), params)["freqs"]

    freqs = _stage(spark, f"{root}/freqs", samples, freqs_for, FREQ_SCHEMA)
    if stop_after == "freqs":
        raise RunInterrupted("stopped after freqs")
    return freqs


def incremental_run(sheet: DataFrame, seq_reads: DataFrame, constructs: DataFrame, root: str,
                    params: RunParams | None = None) -> DataFrame:
    """Compute only samples new to the store; return the full stored output."""
    params = params or RunParams(paired=False, correct=True, strict=False)
    spark = sheet.sparkSession
    ok_sheet, _ = usable_sheet(sheet, seq_reads, constructs, params)
    samples = samplesheet_scan(ok_sheet).select("sample_id")

    def freqs_for(todo):
        sub = ok_sheet.join(todo, "sample_id", "left_semi")
        reads = seq_reads.join(todo, "sample_id", "left_semi")
        counts = sample_counts(reads, sub, constructs, params)["counts"]
        return correct_and_freq(counts, params)["freqs"]

    return _stage(spark, f"{root}/freqs", samples, freqs_for, FREQ_SCHEMA)


def _versions(spark: SparkSession, root: str) -> list[str]:
    return store.committed_attempts(spark, root)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed version of a stored counts table."""
    v = _versions(spark, root)
    if not v:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{v[-1]}/data").select("sample_id", "barcode", "count")


def upsert_counts(spark: SparkSession, root: str, incoming: DataFrame) -> DataFrame:
    """Replace every incoming sample whole; commit the result as a new version.

    Idempotent: applying the same incoming rows again yields the same table.
    """
    cur = current_counts(spark, root)
    # Stored, as it is read for the samples it replaces and, to draw ranges and to write them, for its rows.
    inc = materialize(incoming.select("sample_id", "barcode", F.col("count").cast("long").alias("count")))
    kept = cur.join(inc.select("sample_id").distinct(), "sample_id", "left_anti")
    new = kept.unionByName(inc)
    attempt = store.new_attempt(root)
    store.commit_attempt(spark, attempt, new, new.select("sample_id"))
    return current_counts(spark, root)


def init_counts(spark: SparkSession, root: str, counts: DataFrame) -> DataFrame:
    """Store ``counts`` as the first version when the store is empty."""
    if not _versions(spark, root):
        counts = materialize(counts.select("sample_id", "barcode", "count"))
        attempt = store.new_attempt(root)
        store.commit_attempt(spark, attempt, counts, counts.select("sample_id"))
    return current_counts(spark, root)


def _upsert_sql() -> str:
    from amplicount.operators.extract import EXACT_BARCODE_COUNTS_SQL

    return (f"WITH inc AS ({EXACT_BARCODE_COUNTS_SQL}), "
            "stored AS (SELECT sample_id, barcode, sum(count)::BIGINT AS count FROM bc_tallies GROUP BY ALL) "
            "SELECT * FROM stored WHERE sample_id NOT IN (SELECT sample_id FROM inc) "
            "UNION ALL SELECT sample_id, barcode, count FROM inc")


# DuckDB SQL stating the same result (checked by the tests): stored counts with every incoming sample replaced.
UPSERT_SAMPLE_COUNTS_SQL = _upsert_sql()
