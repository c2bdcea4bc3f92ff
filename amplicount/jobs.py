"""Ready-to-run jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables
(``sample_sheet``, ``seq_reads``, ``constructs``, ``bc_tallies``,
``dual_tallies``, ``alignments``, ``ring_anchors``, ``ring_reads``) and
returns a DataFrame with default parameters. Jobs that write (exports,
publishing, stores) write into a fresh folder under the session's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.functions.poisson import min_parent_table
from amplicount.operators import alignments as AL
from amplicount.operators import cluster as CL
from amplicount.operators import compare as CM
from amplicount.operators import construct_check as CK
from amplicount.operators import constructs as CO
from amplicount.operators import correct as C
from amplicount.operators import counting as N
from amplicount.operators import extract as X
from amplicount.operators import known_library as KL
from amplicount.operators import multicolumn as MC
from amplicount.operators import pairs as P
from amplicount.operators import rings as RG
from amplicount.plans import incremental as INC
from amplicount.plans import report as RP
from amplicount.plans.run import RunParams, run, sample_counts
from amplicount.session import ensure_checkpoint_dir, ship_package, stored, work_dir
from amplicount.sources import reads as RD
from amplicount.sources import samplesheet as SS
from amplicount.sources import sinks as SK
from amplicount.sources.counts import count_table_scan as _count_table_scan
from amplicount.sources.sequence_files import sequence_scan
from amplicount.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    # Python workers need this package, and the iterative jobs a checkpoint folder.
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    return Tables(spark, folder)


def _tallies(spark, folder) -> DataFrame:
    return _count_table_scan(_t(spark, folder).bc_tallies)


def _cmap(spark, folder, min_centroid=2) -> DataFrame:
    return C.correct_counts(_tallies(spark, folder), min_centroid=min_centroid)


def _intake(spark, folder) -> DataFrame:
    t = _t(spark, folder)
    return P.intake_by_pair(t.seq_reads, t.sample_sheet)


def _written(df: DataFrame, name: str, outdir: str | None, partition_by=("sample_id",), sort_by=None) -> DataFrame:
    """``df`` computed once, and written as CSV with a folder for each value of ``partition_by``."""
    df = stored(df, name)
    SK.write_table(df, f"{outdir or work_dir(df.sparkSession, 'results')}/{name}", list(partition_by), sort_by)
    return df


# --- sources and sinks -------------------------------------------------------

def samplesheet_scan(spark, folder, paired: bool = True):
    return SS.samplesheet_scan(_t(spark, folder).sample_sheet, paired)


def missing_inputs(spark, folder, paired: bool = True):
    t = _t(spark, folder)
    return SS.missing_inputs(t.sample_sheet, t.seq_reads, t.constructs, paired)


def read_intake(spark, folder, outdir: str | None = None):
    """Clean reads written as a table partitioned by sample (and the quarantine)."""
    t = _t(spark, folder)
    out = outdir or work_dir(spark, "intake")
    clean = RD.read_intake(t.seq_reads, t.sample_sheet)
    SK.clustered(clean, ["sample_id", "read_id", "mate"]).write.mode("errorifexists") \
        .partitionBy("sample_id").parquet(f"{out}/reads")
    RD.quarantine_bad_records(t.seq_reads, t.sample_sheet).write.mode("errorifexists").parquet(
        f"{out}/quarantine")
    schema = "sample_id string, read_id string, mate int, seq string, qual string, lane int, source_file string"
    return spark.read.schema(schema).parquet(f"{out}/reads").select(*RD.READ_COLUMNS)


def quarantine_bad_records(spark, folder, outdir: str | None = None):
    t = _t(spark, folder)
    return _written(RD.quarantine_bad_records(t.seq_reads, t.sample_sheet), "quarantine", outdir, ())


def duplicate_read_report(spark, folder):
    return RD.duplicate_read_report(_t(spark, folder).seq_reads)


def count_table_scan(spark, folder):
    return _tallies(spark, folder)


def _exported(spark, folder, export, suffix: str, outdir: str | None) -> DataFrame:
    """Records stored once, then written as one file per sample and mate."""
    records = stored(export(_intake(spark, folder)), "records")
    SK.write_records(records, outdir or work_dir(spark, "export"), suffix)
    return records


def fastq_export(spark, folder, outdir: str | None = None):
    return _exported(spark, folder, SK.fastq_export, ".fastq", outdir)


def fasta_export(spark, folder, outdir: str | None = None):
    return _exported(spark, folder, SK.fasta_export, ".fasta", outdir)


def publish_results(spark, folder, outdir: str | None = None):
    t = _t(spark, folder)
    return SK.publish_results(t.sample_sheet, t.seq_reads, t.constructs,
                              outdir or work_dir(spark, "published"))


# --- constructs and templates ---------------------------------------------------

def flank_features(spark, folder):
    return CO.flank_features(_t(spark, folder).constructs)


def linked_template(spark, folder):
    return CO.linked_template(_t(spark, folder).constructs)


def spacer_template(spark, folder, mid: str = "TT"):
    return CO.spacer_template(_t(spark, folder).constructs, mid)


def attach_template(spark, folder):
    t = _t(spark, folder)
    return CO.attach_template(_intake(spark, folder), t.sample_sheet, t.constructs)


# --- read pairs -------------------------------------------------------------------

def pair_mates(spark, folder):
    return P.pair_mates(_intake(spark, folder))


def quality_filter(spark, folder):
    return P.quality_filter(_intake(spark, folder), _t(spark, folder).sample_sheet)


def merge_pairs(spark, folder):
    t = _t(spark, folder)
    return P.merged_reads(t.seq_reads, t.sample_sheet)


def trim_pairs(spark, folder):
    return P.trim_pairs(P.pair_mates(_intake(spark, folder)))


def overlap_correct(spark, folder):
    return P.overlap_correct(P.pair_mates(_intake(spark, folder)))


def read_qc_report(spark, folder):
    return P.read_qc_report(_intake(spark, folder), _t(spark, folder).sample_sheet)


def read_position_report(spark, folder):
    """Bases and quality at every read position, before and after the quality filter."""
    return P.read_position_report(_intake(spark, folder), _t(spark, folder).sample_sheet)


def read_stats(spark, folder):
    return P.read_stats(_intake(spark, folder))


def merged_pair_report(spark, folder):
    t = _t(spark, folder)
    return P.merged_pair_report(t.seq_reads, t.sample_sheet)


# --- extraction and counting ---------------------------------------------------------

def _extracted(spark, folder, keep_unmatched=False, paired=True):
    t = _t(spark, folder)
    return X.extract_from_raw(t.seq_reads, t.sample_sheet, t.constructs, paired=paired,
                              keep_unmatched=keep_unmatched)


def extract_barcodes(spark, folder):
    return _extracted(spark, folder)


def extraction_report(spark, folder):
    return X.extraction_report(_extracted(spark, folder, keep_unmatched=True))


def length_filter(spark, folder):
    return X.length_filter(_extracted(spark, folder))


def barcode_stats(spark, folder):
    return X.barcode_stats(_extracted(spark, folder, keep_unmatched=True))


def barcode_counts(spark, folder, outdir: str | None = None):
    counts = X.barcode_counts(X.length_filter(_extracted(spark, folder)))
    return _written(counts, "barcode_counts", outdir, sort_by=["barcode"])


def exact_barcode_counts(spark, folder):
    t = _t(spark, folder)
    return X.exact_barcode_counts(RD.read_intake(t.seq_reads, t.sample_sheet), t.sample_sheet, t.constructs)


def pattern_extract(spark, folder):
    t = _t(spark, folder)
    return X.pattern_extract(RD.read_intake(t.seq_reads, t.sample_sheet), t.sample_sheet, t.constructs)


def alphabet_filter(spark, folder):
    return N.alphabet_filter(_tallies(spark, folder))


def barcode_freq(spark, folder):
    return N.barcode_freq(_tallies(spark, folder))


def freq_cutoff(spark, folder, cutoffs=2):
    return N.freq_cutoff(N.barcode_freq(_tallies(spark, folder)), cutoffs)


def unique_barcodes(spark, folder, cutoffs=2):
    return N.unique_barcodes(freq_cutoff(spark, folder, cutoffs))


def count_histogram(spark, folder, cutoff: int = 5, width: int = 10):
    return N.count_histogram(freq_cutoff(spark, folder, cutoff), width)


def cutoff_cross(spark, folder, cutoffs=(2,)):
    return N.cutoff_cross(_tallies(spark, folder), cutoffs)


# --- error correction -------------------------------------------------------------------

def poisson_min_parent(spark, folder, rate: float = 0.1):
    return min_parent_table(_tallies(spark, folder), rate)


def deletion_keys(spark, folder):
    return C.deletion_key_table(_tallies(spark, folder))


def deletion_neighbors(spark, folder):
    return C.deletion_neighbors(_tallies(spark, folder))


def best_parent(spark, folder):
    return C.best_parent(C.correction_table(_tallies(spark, folder)))


def error_forest(spark, folder):
    return C.error_forest(C.correction_table(_tallies(spark, folder)))


def correction_map(spark, folder):
    return _cmap(spark, folder)


def corrected_counts(spark, folder, outdir: str | None = None):
    return _written(C.corrected_counts(_cmap(spark, folder)), "corrected_counts", outdir,
                    sort_by=[F.col("count").desc(), F.col("barcode")])


def corrected_with_low_count(spark, folder):
    return C.corrected_with_low_count(_cmap(spark, folder))


def correction_stats(spark, folder):
    return C.correction_stats(_cmap(spark, folder))


def corrected_freqs(spark, folder, cutoffs=2, outdir: str | None = None):
    outdir = outdir or work_dir(spark, "results")
    freqs = _written(RP.corrected_freqs(_tallies(spark, folder), cutoffs), "freqs", outdir, ["cutoff", "sample_id"])
    SK.write_table(N.unique_barcodes(freqs), f"{outdir}/unique_barcodes", ["cutoff", "sample_id"])
    return freqs


def correction_sweep(spark, folder, min_centroids=(1, 2, 5)):
    return C.correction_sweep(_tallies(spark, folder), min_centroids)


def ranked_counts(spark, folder, outdir: str | None = None):
    return _written(N.ranked_counts(C.corrected_counts(_cmap(spark, folder))), "ranked_counts", outdir, sort_by=["rank_no"])


def barcode_sharing(spark, folder):
    return N.barcode_sharing(C.corrected_counts(_cmap(spark, folder)))


def library_evenness(spark, folder):
    """Evenness of each sample's corrected barcodes, singletons included."""
    return N.library_evenness(C.corrected_counts(_cmap(spark, folder, min_centroid=1)))


def all_barcodes_freq(spark, folder, cutoffs=(2, 5), outdir: str | None = None):
    return _written(RP.all_barcodes_freq(RP.corrected_freqs(_tallies(spark, folder), cutoffs)), "all_barcodes_freq", outdir, ["cutoff"])


def all_uniq_barcodes(spark, folder, cutoffs=(2, 5), outdir: str | None = None):
    return _written(RP.all_uniq_barcodes(RP.corrected_freqs(_tallies(spark, folder), cutoffs)), "all_uniq_barcodes", outdir, ["cutoff"])


def _pooled(spark, folder) -> DataFrame:
    return CM.pooled_counts(CM.pooled_correct(_t(spark, folder).bc_tallies))


def selection_change(spark, folder, baseline: str | None = None, cutoff: int = 2, outdir: str | None = None):
    """Each barcode's frequency against the baseline sample's; barcodes lost per sample are written."""
    change, lost = CM.selection_change(_pooled(spark, folder), baseline, cutoff)
    _written(lost, "lost_barcodes", outdir, ())
    return change


def sample_similarity(spark, folder):
    """Pairs of samples by the barcodes they share."""
    return CM.sample_similarity(_pooled(spark, folder))


def sequencing_saturation(spark, folder):
    """Barcodes that each sample would have shown with fewer reads, singletons included."""
    return N.sequencing_saturation(C.corrected_counts(_cmap(spark, folder, min_centroid=1)))


def cluster_members(spark, folder):
    """Every barcode with the center of its Hamming cluster."""
    return CL.cluster_members(CL.hamming_cluster(_tallies(spark, folder)))


def multi_column_correct(spark, folder):
    return MC.multi_column_correct(_t(spark, folder).dual_tallies)


def multi_column_audit(spark, folder):
    return MC.multi_column_audit(_t(spark, folder).dual_tallies)


def multi_column_stats(spark, folder, outdir: str | None = None):
    stats = stored(MC.multi_column_stats(_t(spark, folder).dual_tallies), "column_stats")
    MC.write_stats_log(stats, f"{outdir or work_dir(spark, 'results')}/correction_log")
    return stats


def hamming_cluster(spark, folder):
    return CL.hamming_cluster(_tallies(spark, folder))


def cluster_quality(spark, folder):
    return CL.cluster_quality(CL.hamming_cluster(_tallies(spark, folder)))


# --- long reads and alignments ------------------------------------------------------------

def reorient_circular(spark, folder):
    t = _t(spark, folder)
    return RG.reorient_circular(t.ring_reads, t.ring_anchors)


def cigar_project(spark, folder):
    return AL.cigar_project(_t(spark, folder).alignments)


def alignment_consensus(spark, folder):
    """The consensus of each sample's aligned reads at every covered position."""
    return AL.alignment_consensus(_t(spark, folder).alignments)


def construct_variants(spark, folder):
    """Positions where aligned reads disagree with the construct's map."""
    return AL.construct_variants(alignment_consensus(spark, folder), _t(spark, folder).constructs)


# --- whole runs and reports ------------------------------------------------------------------

def _run(spark, folder, params: RunParams, publish: bool = True):
    t = _t(spark, folder)
    out = run(t.sample_sheet, t.seq_reads, t.constructs, params,
              outdir=work_dir(spark, "run") if publish else None)
    return out


def run_paired_corrected(spark, folder, strict: bool = False):
    return _run(spark, folder, RunParams(paired=True, correct=True, strict=strict))["freqs"]


def run_paired_raw(spark, folder, strict: bool = False):
    return _run(spark, folder, RunParams(paired=True, correct=False, strict=strict))["freqs"]


def run_single_corrected(spark, folder, strict: bool = False):
    return _run(spark, folder, RunParams(paired=False, correct=True, strict=strict))["freqs"]


def run_single_raw(spark, folder, strict: bool = False):
    return _run(spark, folder, RunParams(paired=False, correct=False, strict=strict))["freqs"]


def run_known_library(spark, folder, library: str | None = None, outdir: str | None = None):
    """Frequencies of a known library's barcodes in all other samples; reads without a match are written per sample."""
    outdir = outdir or work_dir(spark, "results")
    freqs, matches = KL.known_library_run(barcode_counts(spark, folder, outdir), library)
    _written(matches, "library_matches", outdir, ())
    return _written(freqs, "library_freqs", outdir)


def resume_run(spark, folder, root: str | None = None):
    t = _t(spark, folder)
    return INC.resumable_run(t.sample_sheet, t.seq_reads, t.constructs, root or work_dir(spark, "resumable"))


def incremental_sample_run(spark, folder, root: str | None = None):
    t = _t(spark, folder)
    return INC.incremental_run(t.sample_sheet, t.seq_reads, t.constructs,
                               root or work_dir(spark, "incremental"))


def upsert_sample_counts(spark, folder, root: str | None = None):
    root = root or work_dir(spark, "counts-store")
    INC.init_counts(spark, root, _tallies(spark, folder))
    return INC.upsert_counts(spark, root, exact_barcode_counts(spark, folder))


def _paired_counts(spark, folder):
    t = _t(spark, folder)
    return sample_counts(t.seq_reads, t.sample_sheet, t.constructs, RunParams())


def nonempty_samples(spark, folder):
    return N.nonempty_samples(_paired_counts(spark, folder)["counts"])


def dropped_samples(spark, folder):
    t = _t(spark, folder)
    out = _paired_counts(spark, folder)
    return N.dropped_samples(t.sample_sheet, out["counts"], out["reads"])


def sample_summary(spark, folder, correct: bool = True, outdir: str | None = None):
    out = _paired_counts(spark, folder)
    cs = C.correction_stats(C.correct_counts(out["counts"])) if correct else None
    return _written(RP.sample_summary(out["read_stats"], out["barcode_stats"], cs), "summary", outdir)


def stats_long(spark, folder):
    return RP.stats_long(sample_summary(spark, folder))


def all_stats(spark, folder, outdir: str | None = None):
    return _written(RP.all_stats([sample_summary(spark, folder, outdir=outdir)]), "all_stats", outdir, ())


# --- reports that the main jobs call for ------------------------------------------------------

def template_errors(spark, folder):
    """Constructs that have fewer than two barcode flanks."""
    return CO.template_errors(_t(spark, folder).constructs)


def samples_without_template(spark, folder):
    """Sheet samples whose construct cannot give a search template."""
    t = _t(spark, folder)
    return CO.samples_without_template(t.sample_sheet, t.constructs)


def orphan_mates(spark, folder):
    """Per sample, intake reads whose other mate is missing."""
    return P.orphan_mates(_intake(spark, folder))


def construct_check(spark, folder, outdir: str | None = None):
    """How many reads of each sample fit each construct; samples listed with a wrong one are written."""
    t = _t(spark, folder)
    check = stored(CK.construct_check(RD.read_intake(t.seq_reads, t.sample_sheet), t.sample_sheet, t.constructs), "construct_check")
    _written(CK.wrong_constructs(check, t.sample_sheet), "wrong_constructs", outdir, ())
    return check


def short_anchors(spark, folder):
    """Orientation anchors too short for ten 20-mers."""
    return RG.short_anchors(_t(spark, folder).ring_anchors)


def hamming_clusters(spark, folder):
    """Per sample and cluster of the Hamming clustering: members and reads."""
    return CL.cluster_summary(CL.hamming_cluster(_tallies(spark, folder)))


def fastq_scan(spark, folder, outdir: str | None = None):
    """Round trip: clean reads written as FASTQ files, then scanned back.

    Returns (sample_id, mate, read_id, seq, qual); the sample and mate come from the names of the files.
    """
    out = outdir or work_dir(spark, "fastq-scan")
    fastq_export(spark, folder, out)
    reads, _ = sequence_scan(spark, out, strict=True)
    return reads.select(
        F.regexp_extract("path", r"^(.*)_R[12]\.fastq$", 1).alias("sample_id"),
        F.regexp_extract("path", r"_R([12])\.fastq$", 1).cast("int").alias("mate"), "read_id", "seq", "qual")
