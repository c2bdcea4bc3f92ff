"""Keeping per-sample results current while read chunks land.

Read records arrive as Parquet files in a landing folder (any order of
arrival; late and re-delivered chunks included). A Structured Streaming
query reads the folder and, per micro-batch (``foreachBatch``):

1. keeps the batch's records of known samples that are well formed and
   stores them as one attempt named by the batch id (each try of a batch
   writes its own folder; the first one committed is the one kept);
2. recomputes the result of every sample touched by the batch from *all*
   stored records of that sample, applying the usual intake rules (one
   record per read key, earliest landing first), and stores it as an
   attempt of the result table.

Each attempt is committed by a marker written after its data. A batch that
is replayed after a failure (Spark replays the uncommitted batch from its
checkpoint) either finds its committed attempt and reuses it, or writes a new
one beside the abandoned, unmarked folder, which readers ignore. Results are
recomputed from the deduplicated records rather than incremented, so nothing
is ever counted twice. There is no watermark cut-off: a chunk that lands
days late simply touches its sample again.

The current result is, per sample, the newest committed attempt that holds
it.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.operators.extract import exact_barcode_counts
from amplicount.operators.pairs import read_stats
from amplicount.session import materialize
from amplicount.sources import store
from amplicount.sources.reads import known_samples, read_intake

SEQ_READS_SCHEMA = ("sample_id string, read_id string, mate int, seq string, qual string, lane int, "
                    "source_file string, landed_at timestamp")
COUNT_SCHEMA = "sample_id string, barcode string, count bigint"
STATS_SCHEMA = ("sample_id string, mate int, num_seqs bigint, sum_len bigint, min_len int, "
                "avg_len double, max_len int")


def _batch_prefix(batch_id: int) -> str:
    return f"attempt={batch_id:012d}-"


def _committed_for_batch(spark, root: str, batch_id: int) -> str | None:
    """The committed attempt of ``batch_id`` under ``root``, if there is one."""
    for a in store.committed_attempts(spark, root):
        if a.rsplit("/", 1)[-1].startswith(_batch_prefix(batch_id)):
            return a
    return None


def _write_attempt(spark, root: str, batch_id: int, data: DataFrame, samples: DataFrame) -> str:
    """Commit one try of a batch, unless an earlier try already committed it.

    Every try writes a fresh folder (batch id plus a random suffix), so a
    replay never overwrites or removes what an interrupted try left behind;
    readers only see folders whose marker was written.
    """
    done = _committed_for_batch(spark, root, batch_id)
    if done:
        return done
    path = f"{root.rstrip('/')}/{_batch_prefix(batch_id)}{uuid.uuid4().hex[:8]}"
    store.commit_attempt(spark, path, data, samples)
    return path


FULL = "_FULL"


def _live_attempts(spark, root: str) -> list[str]:
    """Committed attempts from the newest full (compacted) one onwards."""
    parts = store.committed_attempts(spark, root)
    for i in range(len(parts) - 1, -1, -1):
        if store.exists(spark, f"{parts[i]}/{FULL}"):
            return parts[i:]
    return parts


def stored_records(spark: SparkSession, root: str) -> DataFrame:
    parts = _live_attempts(spark, f"{root}/records")
    out = spark.createDataFrame([], SEQ_READS_SCHEMA)
    for a in parts:
        out = out.unionByName(spark.read.schema(SEQ_READS_SCHEMA).parquet(f"{a}/data"))
    return out


def current_result(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Per sample, the rows of the newest committed result attempt holding it."""
    parts = _live_attempts(spark, f"{root}/result")
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    data = spark.createDataFrame([], schema + ", _v int")
    done = spark.createDataFrame([], "sample_id string, _v int")
    for i, a in enumerate(parts):
        data = data.unionByName(spark.read.schema(schema).parquet(f"{a}/data").withColumn("_v", F.lit(i)))
        done = done.unionByName(spark.read.parquet(f"{a}/done").select("sample_id", F.lit(i).alias("_v")))
    latest = done.groupBy("sample_id").agg(F.max("_v").alias("_v"))
    return data.join(latest, ["sample_id", "_v"]).select(*cols)


def _last_batch(spark, root: str) -> int:
    names = [a.rsplit("/", 1)[-1] for a in store.committed_attempts(spark, root)]
    ids = [int(n[len("attempt="):len("attempt=") + 12]) for n in names if n.startswith("attempt=")]
    return max(ids) if ids else -1


def compact(spark: SparkSession, root: str, schema: str) -> None:
    """Fold the stream's stored attempts into one full attempt per table.

    Records keep, per read key, only the record the intake rule would choose
    (the rule is a minimum, so choosing again later gives the same answer),
    in its raw form; results keep each sample's newest rows. The full attempt
    is named after the last batch it covers, so later batches sort after it,
    and readers start from it. Nothing is removed: older attempts stay on
    disk and simply stop being read. Run it between stream runs.
    """
    from amplicount.functions.dna import strip_mate_suffix

    rec_root, res_root = f"{root}/records", f"{root}/result"
    recs = stored_records(spark, root)
    rec = F.struct("landed_at", "seq", F.col("qual").isNull().alias("qn"), "qual", "lane",
                   "source_file", "read_id")
    chosen = (recs.withColumn("_k", strip_mate_suffix("read_id"))
              .groupBy("sample_id", "_k", "mate").agg(F.min(rec).alias("r"))
              .select("sample_id", "r.read_id", "mate", "r.seq", "r.qual", "r.lane",
                      "r.source_file", "r.landed_at"))
    result = current_result(spark, root, schema)
    for tree, data, samples in ((rec_root, chosen, chosen), (res_root, result, None)):
        last = _last_batch(spark, tree)
        if last < 0:
            continue
        if samples is None:
            parts = _live_attempts(spark, tree)
            samples = spark.createDataFrame([], "sample_id string")
            for a in parts:
                samples = samples.unionByName(spark.read.parquet(f"{a}/done").select("sample_id"))
        path = f"{tree}/{_batch_prefix(last)}~full-{uuid.uuid4().hex[:8]}"
        data = materialize(data)
        samples = materialize(samples.select("sample_id").distinct())
        data.write.mode("errorifexists").partitionBy("sample_id").parquet(f"{path}/data")
        samples.write.mode("errorifexists").parquet(f"{path}/done")
        store.touch(spark, f"{path}/{FULL}")
        store.touch(spark, f"{path}/{store.MARKER}")


def run_sample_stream(spark: SparkSession, landing: str, sheet: DataFrame, root: str,
                      job: Callable[[DataFrame], DataFrame], schema: str,
                      checkpoint: str | None = None, files_per_batch: int = 1,
                      available_now: bool = True) -> DataFrame:
    """Consume ``landing`` and keep ``job`` (records -> per-sample rows) current.

    With ``available_now`` the query processes what has landed and stops
    (a scheduled incremental run); otherwise it keeps running and the caller
    owns the returned query's lifetime through ``spark.streams``.
    """
    known = known_samples(sheet)
    ckpt = checkpoint or f"{root.rstrip('/')}/_stream_checkpoint"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        recs = batch.join(known, "sample_id", "left_semi").where(
            F.col("qual").isNull() | (F.length("qual") == F.length("seq")))
        path = _write_attempt(s, f"{root}/records", batch_id, recs, recs)
        touched = s.read.parquet(f"{path}/done")
        if touched.isEmpty():
            return
        mine = stored_records(s, root).join(touched, "sample_id", "left_semi")
        _write_attempt(s, f"{root}/result", batch_id, job(mine), touched)

    stream = (spark.readStream.schema(SEQ_READS_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", ckpt)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        writer.start()
    return current_result(spark, root, schema)


def streaming_barcode_counts(spark: SparkSession, landing: str, sheet: DataFrame, constructs: DataFrame,
                             root: str, **kw) -> DataFrame:
    """Exact-flank barcode counts per sample, kept current as chunks land."""
    def job(records: DataFrame) -> DataFrame:
        return exact_barcode_counts(read_intake(records, sheet), sheet, constructs)

    return run_sample_stream(spark, landing, sheet, root, job, COUNT_SCHEMA, **kw)


def streaming_read_stats(spark: SparkSession, landing: str, sheet: DataFrame, root: str,
                         **kw) -> DataFrame:
    """Read statistics per sample and mate, kept current as chunks land."""
    def job(records: DataFrame) -> DataFrame:
        return read_stats(read_intake(records, sheet))

    return run_sample_stream(spark, landing, sheet, root, job, STATS_SCHEMA, **kw)
