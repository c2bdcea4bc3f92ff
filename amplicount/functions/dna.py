"""Column expressions over DNA and quality strings.

All of these compile to built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bases that the complement maps; anything else (N, lower case, IUPAC codes)
# is kept as it is.
COMPLEMENT_FROM = "ACGT"
COMPLEMENT_TO = "TGCA"

# Phred+33: quality score = character code - 33.
PHRED_OFFSET = 33


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revcomp(seq) -> Column:
    """Reverse complement; only upper-case A, C, G, T are complemented."""
    return F.reverse(F.translate(_col(seq), COMPLEMENT_FROM, COMPLEMENT_TO))


def strip_mate_suffix(read_id) -> Column:
    """Drop one trailing '/1' or '/2' from a read name (no regex: a suffix test)."""
    r = _col(read_id)
    return F.when(r.endswith("/1") | r.endswith("/2"),
                  F.substring(r, F.lit(1), F.length(r) - 2)).otherwise(r)


def char_count(s, char_class: str) -> Column:
    """Number of characters of ``s`` inside a Java regex character class."""
    s = _col(s)
    return F.length(s) - F.length(F.regexp_replace(s, char_class, ""))


def _code_class(lo: int, hi: int) -> str:
    """Regex class of characters whose code lies in [lo, hi]."""
    return "[\\x{%X}-\\x{%X}]" % (max(lo, 0), max(hi, 0))


def qual_below(qual, q: int) -> Column:
    """Number of quality characters with score below ``q``."""
    return char_count(qual, _code_class(0, PHRED_OFFSET + q - 1))


def qual_at_least(qual, q: int) -> Column:
    """Number of quality characters with score ``q`` or more."""
    return char_count(qual, _code_class(PHRED_OFFSET + q, 0x10FFFF))


def n_count(seq) -> Column:
    """Number of 'N' or 'n' characters."""
    return char_count(seq, "[Nn]")


def gc_count(seq) -> Column:
    """Number of G or C bases, either case."""
    return char_count(seq, "[GCgc]")


def deletion_keys(barcode) -> Column:
    """The barcode itself plus every single-character deletion, deduplicated.

    'AAT' -> ['AAT', 'AT', 'AA']. An empty string has the single key ''.
    Guarded because ``sequence(1, 0)`` counts down rather than being empty.
    """
    b = _col(barcode)
    dels = F.transform(
        F.sequence(F.lit(1), F.length(b)),
        lambda i: F.concat(F.substring(b, F.lit(1), i - 1), F.substring(b, i + 1, F.length(b))),
    )
    return F.when(F.length(b) > 0, F.array_distinct(F.concat(F.array(b), dels))).otherwise(
        F.array(F.lit(""))
    )


def is_acgt(barcode) -> Column:
    """Non-empty and made only of upper-case A, C, G and T."""
    return _col(barcode).rlike(r"^[ACGT]+\z")


def rank_key(count, barcode) -> Column:
    """Visit order of the correction pass: count descending, then barcode.

    Smaller structs come first, so ``min`` picks the most abundant barcode
    and breaks ties by byte order.
    """
    return F.struct((-_col(count)).alias("neg_count"), _col(barcode).alias("barcode"))
