"""The whole run: sample sheet and reads to corrected barcode frequencies.

Four modes: paired or single-end reads, with or without error correction.

1. Check inputs (``missing_inputs``). Strict runs stop before any work;
   otherwise samples with missing inputs are skipped and listed.
2. Intake, then (paired mode) quality filter, mate pairing and merging.
3. Barcode extraction between the construct's flanks; length filter; counts.
   The extraction output and the counts are materialised once (checkpoint in
   the shared folder) because statistics, counts and reports all reuse them.
4. Optional correction per sample, then frequencies and cutoffs.
5. Optional publishing of every table into an output folder.

Per-sample results never depend on other samples: every join and grouping
carries ``sample_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.operators import correct as C
from amplicount.operators import counting
from amplicount.session import materialize
from amplicount.operators.extract import (
    barcode_counts, barcode_stats, extract_barcodes, extraction_reads, extraction_report,
    length_filter, with_templates,
)
from amplicount.operators.pairs import intake_by_pair, read_stats
from amplicount.sources.samplesheet import check_inputs, missing_inputs


@dataclass
class RunParams:
    paired: bool = True
    correct: bool = True
    strict: bool = True
    error_rate: float = 0.1
    min_overlap: int = 3
    min_bc_len: int = 20
    max_bc_len: int = 60
    min_centroid: int = 2
    max_edits: int = 3
    rate: float = 0.1
    cutoffs: list = field(default_factory=lambda: [2])


FREQ_SCHEMA = "sample_id string, cutoff int, barcode string, n bigint, freq double"


def usable_sheet(sheet: DataFrame, files: DataFrame, constructs: DataFrame,
                 params: RunParams) -> tuple[DataFrame, DataFrame]:
    """(sheet of runnable samples, missing inputs); raises when strict."""
    # Stored, as each use of the sheet would look through all reads for their files again.
    missing = materialize(missing_inputs(sheet, files, constructs, params.paired))
    if params.strict:
        check_inputs(sheet, files, constructs, params.paired)
        return sheet, missing
    return sheet.join(missing.select("sample_id").distinct(), "sample_id", "left_anti"), missing


def sample_counts(seq_reads: DataFrame, sheet: DataFrame, constructs: DataFrame,
                  params: RunParams) -> dict[str, DataFrame]:
    """Intake to barcode counts; returns the intermediate tables by name.

    The intake feeds read statistics, extraction and the dropped-sample
    report, so it is persisted (memory, spilling to disk) and computed once;
    a lost executor's blocks are rebuilt from lineage.
    """
    reads = intake_by_pair(seq_reads, sheet).persist(StorageLevel.MEMORY_AND_DISK)
    stats = materialize(read_stats(reads))
    ex_in = with_templates(extraction_reads(reads, sheet, params.paired, intake_done=True),
                           sheet, constructs)
    extracted = materialize(extract_barcodes(ex_in, params.error_rate, params.min_overlap,
                                      keep_unmatched=True))
    hits = extracted.where(F.col("barcode").isNotNull())
    filtered = length_filter(hits, params.min_bc_len, params.max_bc_len)
    counts = materialize(barcode_counts(filtered))
    return {
        "reads": reads, "read_stats": stats, "extracted_all": extracted, "extracted": hits,
        "filtered": filtered, "barcode_stats": barcode_stats(extracted, params.min_bc_len,
                                                            params.max_bc_len),
        "extraction_report": extraction_report(extracted), "counts": counts,
    }


def correct_and_freq(counts: DataFrame, params: RunParams) -> dict[str, DataFrame]:
    """Counts to (optionally corrected) frequencies above the cutoffs."""
    out: dict[str, DataFrame] = {}
    final = counts
    if params.correct:
        table = C.correction_table(counts, params.min_centroid, params.max_edits, params.rate)
        cmap = C.correction_map(table)
        final = C.corrected_counts(cmap)
        out.update(correction_table=table, correction_map=cmap,
                   correction_stats=C.correction_stats(cmap), corrected_counts=final)
    freqs = counting.barcode_freq(final)
    cut = counting.freq_cutoff(freqs, params.cutoffs)
    out.update(freqs_all=freqs, freqs=cut, uniq=counting.unique_barcodes(cut))
    return out


def run(sheet: DataFrame, seq_reads: DataFrame, constructs: DataFrame,
        params: RunParams | None = None, outdir: str | None = None,
        files: DataFrame | None = None) -> dict[str, DataFrame]:
    """Run the whole workflow; publish into ``outdir`` when given.

    ``files`` lists the delivered read files as ``source_file``; without it, the
    reads tell which there are.
    """
    params = params or RunParams()
    ok_sheet, missing = usable_sheet(sheet, seq_reads if files is None else files, constructs, params)
    out = sample_counts(seq_reads, ok_sheet, constructs, params)
    out["missing_inputs"] = missing
    out["dropped_samples"] = counting.dropped_samples(ok_sheet, out["counts"], out["reads"])
    out.update(correct_and_freq(out["counts"], params))
    if outdir:
        from amplicount.sources.sinks import publish_run

        publish_run(out, outdir, params)
    return out
