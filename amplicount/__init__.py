"""amplicount: DNA barcode counting on Spark DataFrames.

Sequencing reads of barcoded libraries go in; per-sample barcode counts,
error-corrected counts and frequencies come out. Every stage is a
``DataFrame -> DataFrame`` function over tables that hold many samples at
once, keyed by ``sample_id``, so Spark partitions and shuffles the work.

Sub-packages:

* ``sources``   -- table loading, the sample sheet, read intake and sinks.
* ``functions`` -- Column expressions and small vectorised helpers (DNA
  complement, deletion keys, quality tallies, Poisson thresholds, alignment).
* ``operators`` -- the jobs: constructs to templates, pair merging, barcode
  extraction, counting, error correction, clustering, reports.
* ``plans``     -- whole runs composed from the operators, plus resumable,
  incremental and upsert variants.
* ``streaming`` -- Structured Streaming versions of counting and read stats.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
