"""Plasmid constructs to barcode flanks and search templates.

A construct lists named features as 0-based, end-exclusive intervals of its
sequence. Barcode flanks are the features named ``BARCODE``, up to two
digits, then ``UP`` or ``DN``. The constructs table is small and fixed, so
these jobs are cheap; their results are joined to reads by sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.sources.reads import read_intake
from amplicount.sources.samplesheet import samplesheet_scan

# Feature names that mark a barcode flank; matched at the start of the name.
FLANK_NAME_PATTERN = "^BARCODE[0-9]{0,2}(UP|DN)"


def flank_features(constructs: DataFrame, pattern: str = FLANK_NAME_PATTERN) -> DataFrame:
    """(construct, name, flank_start, flank_end, seq) per barcode flank.

    For a name listed twice the later entry wins. Strand is ignored.
    """
    feats = constructs.select(
        "construct", "seq", F.posexplode("features").alias("pos", "f")
    ).where(F.col("f.name").rlike(pattern))
    latest = feats.groupBy("construct", F.col("f.name").alias("name")).agg(
        F.max_by(F.struct(F.col("f.start").alias("s"), F.col("f.end").alias("e"), "seq"), "pos")
        .alias("x")
    )
    return latest.select(
        "construct", "name",
        F.col("x.s").alias("flank_start"),
        F.col("x.e").alias("flank_end"),
        F.substring(F.col("x.seq"), F.col("x.s") + 1, F.col("x.e") - F.col("x.s")).alias("seq"),
    )


def _ordered_flanks(constructs: DataFrame) -> DataFrame:
    flanks = flank_features(constructs)
    return flanks.groupBy("construct").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("flank_start").alias("start"), F.col("name"), F.col("seq")
        ))).alias("flanks")
    )


def linked_template(constructs: DataFrame) -> DataFrame:
    """(construct, up, dn, template='UP...DN') from the first two flanks by start.

    Names do not matter: the leftmost flank is ``up``, the next is ``dn``;
    further flanks are ignored. Constructs with fewer than two give no row
    (see ``template_errors``).
    """
    o = _ordered_flanks(constructs).where(F.size("flanks") >= 2)
    up = F.col("flanks")[0]["seq"]
    dn = F.col("flanks")[1]["seq"]
    return o.select(
        "construct", up.alias("up"), dn.alias("dn"),
        F.concat(up, F.lit("..."), dn).alias("template"),
    )


def template_errors(constructs: DataFrame) -> DataFrame:
    """Constructs that cannot give a template: (construct, n_flanks, error)."""
    o = constructs.select("construct").join(_ordered_flanks(constructs), "construct", "left")
    n = F.coalesce(F.size("flanks"), F.lit(0))
    return o.select("construct", n.alias("n_flanks")).where(F.col("n_flanks") < 2).withColumn(
        "error", F.lit("fewer than two barcode flanks")
    )


def spacer_template(constructs: DataFrame, mid: str = "TT") -> DataFrame:
    """(construct, pattern) for the two-region extractor.

    pattern = last 5 bases of the first flank, '[20]', mid, '[20]', first 5
    bases of the second flank.
    """
    t = linked_template(constructs)
    return t.select(
        "construct",
        F.concat(
            F.expr("right(up, 5)"), F.lit("[20]"), F.lit(mid), F.lit("[20]"),
            F.expr("left(dn, 5)"),
        ).alias("pattern"),
    )


def sample_templates(sheet: DataFrame, constructs: DataFrame) -> DataFrame:
    """(sample_id, up, dn): each sheet sample's construct template.

    One row per sample (tiny next to the reads); joined to reads on
    ``sample_id``. Spark broadcasts it when its measured size allows and
    otherwise shuffles, with AQE splitting a hot sample's partition.
    """
    from amplicount.operators.joins import small_side

    samples = samplesheet_scan(sheet).select("sample_id", "construct")
    return small_side(samples.join(linked_template(constructs), "construct").select("sample_id", "up", "dn"))


def samples_without_template(sheet: DataFrame, constructs: DataFrame) -> DataFrame:
    """Sheet samples whose construct has fewer than two flanks (or is unknown)."""
    samples = samplesheet_scan(sheet).select("sample_id", "construct")
    return samples.join(linked_template(constructs).select("construct"), "construct", "left_anti")


def attach_template(reads: DataFrame, sheet: DataFrame, constructs: DataFrame) -> DataFrame:
    """Reads of known samples with their construct's up and dn flanks."""
    return reads.join(sample_templates(sheet, constructs), "sample_id").select(
        "sample_id", "read_id", "mate", "seq", "up", "dn"
    )


def attach_template_from_raw(seq_reads: DataFrame, sheet: DataFrame,
                             constructs: DataFrame) -> DataFrame:
    """``attach_template`` over the intake of raw read records."""
    return attach_template(read_intake(seq_reads, sheet), sheet, constructs)


# DuckDB SQL stating the same result (checked by the tests): flanks and templates.
FLANKS_CTE = r"""
feats AS (SELECT construct, seq, pos, features[pos] AS f
          FROM (SELECT construct, seq, features, unnest(range(1, len(features) + 1)) AS pos FROM constructs)),
latest AS (SELECT construct, f.name AS name, arg_max(f, pos) AS f, any_value(seq) AS cseq
           FROM feats WHERE regexp_matches(f.name, '^BARCODE[0-9]{0,2}(UP|DN)') GROUP BY construct, f.name),
flanks AS (SELECT construct, name, f.start AS flank_start, f."end" AS flank_end,
                  substr(cseq, f.start + 1, f."end" - f.start) AS seq FROM latest),
ordered AS (SELECT construct, seq, row_number() OVER (PARTITION BY construct ORDER BY flank_start, name, seq) AS rn,
                   count(*) OVER (PARTITION BY construct) AS n FROM flanks),
tmpl AS (SELECT construct, max(seq) FILTER (WHERE rn = 1) AS up, max(seq) FILTER (WHERE rn = 2) AS dn
         FROM ordered WHERE n >= 2 GROUP BY construct)
"""

FLANK_FEATURES_SQL = "WITH " + FLANKS_CTE + "SELECT construct, name, flank_start, flank_end, seq FROM flanks"

LINKED_TEMPLATE_SQL = "WITH " + FLANKS_CTE + "SELECT construct, up, dn, up || '...' || dn AS template FROM tmpl"

SPACER_TEMPLATE_SQL = "WITH " + FLANKS_CTE + (
    "SELECT construct, right(up, 5) || '[20]' || 'TT' || '[20]' || left(dn, 5) AS pattern FROM tmpl")


def _attach_sql() -> str:
    from amplicount.sources.reads import INTAKE_CTE

    return ("WITH " + INTAKE_CTE + "," + FLANKS_CTE + """,
st AS (SELECT DISTINCT s.sample_id, t.up, t.dn FROM sample_sheet s JOIN tmpl t USING (construct))
SELECT i.sample_id, i.read_id, i.mate, i.seq, st.up, st.dn FROM intake i JOIN st USING (sample_id)
""")


ATTACH_TEMPLATE_SQL = _attach_sql()
