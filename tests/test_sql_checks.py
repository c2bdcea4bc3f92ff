"""Queries whose result SQL can state, compared with DuckDB on the same tables."""

import pytest

from amplicount import jobs
from amplicount.operators import constructs, correct, counting, extract, pairs, rings
from amplicount.plans import incremental
from amplicount.sources import counts, reads, samplesheet, sinks
from sql_compare import duck, rows_of, sql_rows

CASES = {
    "samplesheet_scan": (jobs.samplesheet_scan, samplesheet.SAMPLESHEET_SCAN_SQL),
    "missing_inputs": (jobs.missing_inputs, samplesheet.MISSING_INPUTS_SQL),
    "read_intake": (jobs.read_intake, reads.READ_INTAKE_SQL),
    "quarantine_bad_records": (jobs.quarantine_bad_records, reads.QUARANTINE_BAD_RECORDS_SQL),
    "duplicate_read_report": (jobs.duplicate_read_report, reads.DUPLICATE_READ_REPORT_SQL),
    "count_table_scan": (jobs.count_table_scan, counts.COUNT_TABLE_SCAN_SQL),
    "fastq_export": (jobs.fastq_export, sinks.FASTQ_EXPORT_SQL),
    "fasta_export": (jobs.fasta_export, sinks.FASTA_EXPORT_SQL),
    "flank_features": (jobs.flank_features, constructs.FLANK_FEATURES_SQL),
    "linked_template": (jobs.linked_template, constructs.LINKED_TEMPLATE_SQL),
    "spacer_template": (jobs.spacer_template, constructs.SPACER_TEMPLATE_SQL),
    "attach_template": (jobs.attach_template, constructs.ATTACH_TEMPLATE_SQL),
    "pair_mates": (jobs.pair_mates, pairs.PAIR_MATES_SQL),
    "quality_filter": (jobs.quality_filter, pairs.QUALITY_FILTER_SQL),
    "read_stats": (jobs.read_stats, pairs.READ_STATS_SQL),
    "read_qc_report": (jobs.read_qc_report, pairs.READ_QC_REPORT_SQL),
    "exact_barcode_counts": (jobs.exact_barcode_counts, extract.EXACT_BARCODE_COUNTS_SQL),
    "alphabet_filter": (jobs.alphabet_filter, counting.ALPHABET_FILTER_SQL),
    "barcode_freq": (jobs.barcode_freq, counting.BARCODE_FREQ_SQL),
    "freq_cutoff": (jobs.freq_cutoff, counting.FREQ_CUTOFF_SQL),
    "unique_barcodes": (jobs.unique_barcodes, counting.UNIQUE_BARCODES_SQL),
    "count_histogram": (jobs.count_histogram, counting.COUNT_HISTOGRAM_SQL),
    "cutoff_cross": (jobs.cutoff_cross, counting.CUTOFF_CROSS_SQL),
    "deletion_keys": (jobs.deletion_keys, correct.DELETION_KEYS_SQL),
    "deletion_neighbors": (jobs.deletion_neighbors, correct.DELETION_NEIGHBORS_SQL),
    "reorient_circular": (jobs.reorient_circular, rings.REORIENT_CIRCULAR_SQL),
    "upsert_sample_counts": (jobs.upsert_sample_counts, incremental.UPSERT_SAMPLE_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, folder_name):
    import os

    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "..", folder_name)
    job, sql = CASES[name]
    cols, got = rows_of(job(spark, folder))
    want = sql_rows(duck(folder), sql, cols)
    assert len(got) == len(want)
    assert got == want
