"""Barcode extraction: the bases between two flanks, on the better strand.

Two tiers:

1. **Exact, JVM-side.** ``instr``/``locate`` find both flanks verbatim on the
   forward strand, else on the reverse complement. A verbatim pair of flanks
   has the highest possible score, so for those reads this *is* the answer of
   the approximate search; no Python runs for them.
2. **Approximate, Arrow-batched.** Only the remaining reads reach the
   vectorised semi-global aligner (``functions.align``). The exact result and
   the aligner share one projection: the aligner's input column is null for
   exactly-matched rows, so upstream work (intake shuffle, pair merging) is
   computed once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from amplicount.functions import align
from amplicount.functions.dna import revcomp
from amplicount.functions.overlap import revcomp_str
from amplicount.operators.constructs import sample_templates
from amplicount.operators.pairs import (
    intake_by_pair, merge_pairs, pair_mates, quality_filter, sample_modes,
)
from amplicount.sources.samplesheet import samplesheet_scan

EXTRACT_SCHEMA = "struct<barcode:string,bqual:string,strand:string>"


def _find_verbatim(reads: DataFrame) -> DataFrame:
    """Where both flanks stand verbatim in ``seq``, else in ``turned``, its reverse complement.

    Adds ``<text>_up`` and ``<text>_dn`` for either text, the latter 0 without both flanks. Each step is
    a column of its own: within one expression, a part that is used ten times is computed ten times.
    """
    def find(rows: DataFrame, text: str) -> DataFrame:
        at = F.col(f"{text}_up")
        rows = rows.withColumn(f"{text}_up", F.instr(F.col(text), F.col("up")))
        dn = F.call_function("locate", F.col("dn"), F.col(text), at + F.length("up"))
        return rows.withColumn(f"{text}_dn", F.when(at > 0, dn).otherwise(F.lit(0)))

    return find(find(reads, "seq").withColumn("turned", F.when(F.col("seq_dn") == 0, revcomp("seq"))), "turned")


def _between(text: str, of=None) -> F.Column:
    """What stands between the flanks that ``_find_verbatim`` found in ``text``, of it or of a string as long."""
    start = F.col(f"{text}_up") + F.length("up")
    return F.substring(F.col(text) if of is None else of, start, F.col(f"{text}_dn") - start)


def _approx_udf(error_rate: float, min_overlap: int):
    @pandas_udf(EXTRACT_SCHEMA)
    def approx(seq: pd.Series, qual: pd.Series, up: pd.Series, dn: pd.Series) -> pd.DataFrame:
        n = len(seq)
        out_bc = [None] * n
        out_q = [None] * n
        out_s = [None] * n
        todo = seq.notna() & up.notna() & dn.notna()
        if todo.any():
            frame = pd.DataFrame({"seq": seq[todo], "qual": qual[todo], "up": up[todo], "dn": dn[todo]})
            for (u, d), g in frame.groupby(["up", "dn"], sort=False):
                fwd = list(g["seq"])
                rev = [revcomp_str(s) for s in fwd]
                fs, fa, fb = align.linked_search(fwd, u, d, error_rate, min_overlap)
                rs, ra, rb = align.linked_search(rev, u, d, error_rate, min_overlap)
                for pos, idx in enumerate(g.index):
                    q = g.at[idx, "qual"]
                    q = None if pd.isna(q) else q
                    use_fwd = fs[pos] is not None and (rs[pos] is None or fs[pos] >= rs[pos])
                    if use_fwd:
                        a, b = fa[pos], fb[pos]
                        out_bc[idx] = fwd[pos][a:b]
                        out_q[idx] = q[a:b] if q is not None else None
                        out_s[idx] = "+"
                    elif rs[pos] is not None:
                        a, b = ra[pos], rb[pos]
                        out_bc[idx] = rev[pos][a:b]
                        out_q[idx] = q[::-1][a:b] if q is not None else None
                        out_s[idx] = "-"
        return pd.DataFrame({"barcode": out_bc, "bqual": out_q, "strand": out_s})

    # Marked non-deterministic only so the optimizer never copies the call
    # into several projections or filters that read its result.
    return approx.asNondeterministic()


def extract_barcodes(reads: DataFrame, error_rate: float = 0.1, min_overlap: int = 3,
                     keep_unmatched: bool = False) -> DataFrame:
    """Cut each read's barcode from between its ``up`` and ``dn`` flanks.

    ``reads`` carries (sample_id, read_id, seq, qual, up, dn). Returns
    (sample_id, read_id, barcode, bqual, strand); reads lacking either flank
    are dropped unless ``keep_unmatched`` (then barcode is null and the
    read's length is kept as ``read_len`` for reports).
    """
    seq, qual, up, dn = F.col("seq"), F.col("qual"), F.col("up"), F.col("dn")
    plain = up.rlike("^[ACGT]+$") & dn.rlike("^[ACGT]+$")

    def found(text, quality, strand):
        return F.struct(_between(text).alias("barcode"), _between(text, quality).alias("bqual"), F.lit(strand).alias("strand"))

    exact = F.when(plain & (F.col("seq_dn") > 0), found("seq", qual, "+")).when(
        plain & (F.col("turned_dn") > 0), found("turned", F.reverse(qual), "-"))
    staged = _find_verbatim(reads.select("sample_id", "read_id", "seq", "qual", "up", "dn")).select(
        "sample_id", "read_id", "seq", "qual", "up", "dn", exact.alias("exact"))
    need = F.col("exact").isNull()
    approx = _approx_udf(error_rate, min_overlap)(
        F.when(need, seq), F.when(need, qual), F.when(need, up), F.when(need, dn))
    res = staged.select(
        "sample_id", "read_id", F.length("seq").alias("read_len"),
        F.when(need, approx).otherwise(F.col("exact")).alias("x"),
    ).select("sample_id", "read_id", "read_len", "x.barcode", "x.bqual", "x.strand")
    if keep_unmatched:
        return res
    return res.where(F.col("barcode").isNotNull()).drop("read_len")


def extraction_reads(seq_reads: DataFrame, sheet: DataFrame, paired: bool = True,
                     intake_done: bool = False) -> DataFrame:
    """The reads barcode extraction works on.

    Paired mode: merged pairs of paired samples (after the quality filter)
    plus mate-1 reads of single-end samples. Single-end mode: every sample's
    mate-1 reads, without filtering or merging. With ``intake_done`` the
    first argument already holds the clean reads.
    """
    clean = (lambda rows: rows) if intake_done else (lambda rows: intake_by_pair(rows, sheet))
    first_mates = lambda reads: reads.where(F.col("mate") == 1).select("sample_id", "read_id", "seq", "qual")
    if not paired:
        return first_mates(clean(seq_reads))
    modes = sample_modes(sheet)
    # Samples are told apart before the intake, so that it shuffles each read once.
    of = lambda mode: clean(seq_reads.join(modes.where(mode).select("sample_id"), "sample_id", "left_semi"))
    merged = merge_pairs(pair_mates(quality_filter(of(F.col("paired")), sheet)))
    return merged.unionByName(first_mates(of(~F.col("paired"))))


def with_templates(reads: DataFrame, sheet: DataFrame, constructs: DataFrame) -> DataFrame:
    """Attach each read's sample template (samples without one drop out)."""
    return reads.join(sample_templates(sheet, constructs), "sample_id")


def extract_from_raw(seq_reads: DataFrame, sheet: DataFrame, constructs: DataFrame,
                     paired: bool = True, error_rate: float = 0.1, min_overlap: int = 3,
                     keep_unmatched: bool = False) -> DataFrame:
    """Raw read records to extracted barcodes (intake, merge, template, extract)."""
    reads = with_templates(extraction_reads(seq_reads, sheet, paired), sheet, constructs)
    return extract_barcodes(reads, error_rate, min_overlap, keep_unmatched)


def extraction_report(extracted_all: DataFrame) -> DataFrame:
    """Per sample funnel from ``extract_barcodes(..., keep_unmatched=True)``."""
    matched = F.col("barcode").isNotNull()
    agg = extracted_all.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("reads_in"),
        F.count_if(matched).alias("matched"),
        F.count_if(matched & (F.col("strand") == "-")).alias("reverse_complemented"),
        F.sum("read_len").cast("long").alias("bases_in"),
        F.coalesce(F.sum(F.length("barcode")), F.lit(0)).cast("long").alias("bases_kept"),
    )
    return agg.select("sample_id", "reads_in", "matched", "reverse_complemented",
                      (F.col("reads_in") - F.col("matched")).alias("discarded"),
                      "bases_in", "bases_kept")


def length_filter(barcodes: DataFrame, min_bc_len: int = 20, max_bc_len: int = 60) -> DataFrame:
    """Barcodes with length in [min_bc_len, max_bc_len]; qualities dropped."""
    return barcodes.where(F.length("barcode").between(min_bc_len, max_bc_len)).select(
        "sample_id", "read_id", "barcode")


def barcode_stats(extracted_all: DataFrame, min_bc_len: int = 20, max_bc_len: int = 60) -> DataFrame:
    """Length statistics per sample for stages 'extracted' and 'filtered'.

    One conditional aggregation over the extraction output, then a ``stack``
    to two rows per sample; both stages are always present.
    """
    length = F.length("barcode")
    hit = F.col("barcode").isNotNull()
    kept = hit & length.between(min_bc_len, max_bc_len)

    def stats(name, cond):
        lv = F.when(cond, length)
        return [F.count_if(cond).alias(f"{name}_n"), F.sum(lv).cast("long").alias(f"{name}_sum"),
                F.min(lv).alias(f"{name}_min"), F.avg(lv).alias(f"{name}_avg"),
                F.max(lv).alias(f"{name}_max")]

    agg = extracted_all.groupBy("sample_id").agg(*stats("e", hit), *stats("f", kept))
    rows = F.explode(F.array(
        F.struct(F.lit("extracted").alias("stage"), F.col("e_n").alias("n"), F.col("e_sum").alias("s"),
                 F.col("e_min").alias("lo"), F.col("e_avg").alias("av"), F.col("e_max").alias("hi")),
        F.struct(F.lit("filtered").alias("stage"), F.col("f_n").alias("n"), F.col("f_sum").alias("s"),
                 F.col("f_min").alias("lo"), F.col("f_avg").alias("av"), F.col("f_max").alias("hi")),
    ))
    return agg.select("sample_id", rows.alias("r")).select(
        "sample_id", F.col("r.stage").alias("stage"), F.col("r.n").cast("long").alias("num_seqs"),
        F.coalesce(F.col("r.s"), F.lit(0)).cast("long").alias("sum_len"),
        F.col("r.lo").cast("int").alias("min_len"), F.col("r.av").cast("double").alias("avg_len"),
        F.col("r.hi").cast("int").alias("max_len"),
    )


def barcode_counts(barcodes: DataFrame) -> DataFrame:
    """(sample_id, barcode, count) over length-filtered barcodes."""
    return barcodes.groupBy("sample_id", "barcode").agg(F.count(F.lit(1)).alias("count"))


def exact_barcode_counts(reads: DataFrame, sheet: DataFrame, constructs: DataFrame,
                         min_bc_len: int = 20, max_bc_len: int = 60) -> DataFrame:
    """The minimum answer: exact flanks in mate-1 reads, counted per sample.

    ``reads`` are intake reads. Entirely built-in expressions: no alignment,
    no Python; one shuffle for the count (partial aggregation map-side).
    """
    r = reads.where(F.col("mate") == 1).select("sample_id", "seq").join(
        sample_templates(sheet, constructs), "sample_id")
    bc = F.when(F.col("seq_dn") > 0, _between("seq")).when(F.col("turned_dn") > 0, _between("turned"))
    return (
        _find_verbatim(r).select("sample_id", bc.alias("barcode"))
        .where(F.length("barcode").between(min_bc_len, max_bc_len))
        .groupBy("sample_id", "barcode").agg(F.count(F.lit(1)).alias("count"))
    )


def _anchor_alternatives(anchor: F.Column) -> F.Column:
    """Regex group matching ``anchor`` with at most one substituted base."""
    subs = F.transform(F.sequence(F.lit(1), F.length(anchor)),
                       lambda i: F.overlay(anchor, F.lit("."), i, F.lit(1)))
    return F.concat(F.lit("(?:"), F.array_join(F.concat(F.array(anchor), subs), "|"), F.lit(")"))


def pattern_extract(reads: DataFrame, sheet: DataFrame, constructs: DataFrame, mid: str = "TT",
                    region: int = 20) -> DataFrame:
    """Two-region extractor: ``up5 [20] mid [20] dn5`` around a fixed spacer.

    Each 5-base anchor may carry one substitution. Each construct's pattern
    becomes a Java regex built with column expressions from its flanks, and
    ``regexp_extract`` applies it on the forward strand, then on the reverse
    complement. Returns (sample_id, read_id, bc1, bc2, strand).
    """
    from amplicount.operators.constructs import linked_template

    t = linked_template(constructs).select(
        "construct", F.expr("right(up, 5)").alias("a5"), F.expr("left(dn, 5)").alias("d5"))
    body = f"([ACGTN]{{{region}}}){mid}([ACGTN]{{{region}}})"
    t = t.select("construct", F.concat(_anchor_alternatives(F.col("a5")), F.lit(body),
                                       _anchor_alternatives(F.col("d5"))).alias("rx"))
    from amplicount.operators.joins import small_side

    samples = samplesheet_scan(sheet).select("sample_id", "construct")
    r1 = (reads.where(F.col("mate") == 1).select("sample_id", "read_id", "seq")
          .join(small_side(samples.join(t, "construct")), "sample_id")
          .withColumn("rc", revcomp("seq")))
    g = {k: F.expr(f"regexp_extract({src}, rx, {i})")
         for k, src, i in [("f1", "seq", 1), ("f2", "seq", 2), ("r1", "rc", 1), ("r2", "rc", 2)]}
    fwd = F.length(g["f1"]) > 0
    rev = F.length(g["r1"]) > 0
    out = r1.select(
        "sample_id", "read_id",
        F.when(fwd, g["f1"]).when(rev, g["r1"]).alias("bc1"),
        F.when(fwd, g["f2"]).when(rev, g["r2"]).alias("bc2"),
        F.when(fwd, F.lit("+")).when(rev, F.lit("-")).alias("strand"),
    )
    return out.where(F.col("bc1").isNotNull())


def _exact_sql() -> str:
    from amplicount.operators.constructs import FLANKS_CTE
    from amplicount.sources.reads import INTAKE_CTE

    return ("WITH " + INTAKE_CTE + "," + FLANKS_CTE + """,
st AS (SELECT DISTINCT s.sample_id, t.up, t.dn FROM sample_sheet s JOIN tmpl t USING (construct)),
r AS (SELECT i.sample_id, i.seq, reverse(translate(i.seq, 'ACGT', 'TGCA')) AS rc, st.up, st.dn
      FROM intake i JOIN st USING (sample_id) WHERE i.mate = 1),
f AS (SELECT *, instr(seq, up) AS pu, instr(rc, up) AS ru FROM r),
g AS (SELECT *, CASE WHEN pu > 0 THEN instr(substr(seq, pu + length(up)), dn) ELSE 0 END AS pd,
                CASE WHEN ru > 0 THEN instr(substr(rc, ru + length(up)), dn) ELSE 0 END AS rd FROM f),
b AS (SELECT sample_id, CASE WHEN pu > 0 AND pd > 0 THEN substr(seq, pu + length(up), pd - 1)
                             WHEN ru > 0 AND rd > 0 THEN substr(rc, ru + length(up), rd - 1) END AS barcode
      FROM g)
SELECT sample_id, barcode, count(*)::BIGINT AS count FROM b
WHERE length(barcode) BETWEEN 20 AND 60 GROUP BY sample_id, barcode
""")


# DuckDB SQL stating the same result (checked by the tests): the exact-flank counts.
EXACT_BARCODE_COUNTS_SQL = _exact_sql()
