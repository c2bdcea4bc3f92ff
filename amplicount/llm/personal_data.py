"""Find personal data: candidate spans, judged by boosted trees.

Generators with a high recall propose spans that may overlap. Those of a valid
form (an e-mail address, an IP address, a card number with a right check digit,
an international phone number) are always reported. Gradient-boosted trees judge
the others by their form and by what stands around them. The trees learn from
the spans of the corpus whose form decides (valid or not), from its international
phone numbers as they are written locally, and from a fixed set of examples. The
threshold is the least that keeps the wanted precision on held-out spans. All these
spans count; those with the same features are fitted as one row with their number.

Of spans that overlap, a valid one goes before the others, and the form of a
spelled-out address or local phone number before that of a mere number: '555-123-4567'
fails as a card number, which says nothing about its being a phone number.

A null text is read as an empty one. Equal rows have equal findings.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amplicount.llm.spans import digits, joined, labelled, matches
from amplicount.session import materialize

LOCAL = "A-Za-z0-9._%+-"
#: Patterns whose valid matches are always reported.
BASE = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOCAL_PHONE = r"\(?[0-9]{2,4}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{3,4}"
#: Looser patterns, for the trees to judge.
LOOSE = {
    "spelled_email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[a-z0-9-]{1,64}\x20?(?:\.|[(\[]dot[)\]])\x20?[a-z]{2,12}",
    "local_phone": rf"(?<![0-9+.]){_LOCAL_PHONE}(?!\.?[0-9])",
    "long_number": r"(?<![0-9a-f])[0-9][0-9\x20.-]{7,22}[0-9](?![0-9a-f])",
}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_CONTEXT = ("mail|contact|write", "phone|call|tel|fax|mobile", "card|visa|account|iban", "version|order|id|no\\.?|page")
#: Invented examples: whether they are personal data, what stands before, and the span.
EXAMPLES = [
    (True, ("", "call ", "phone: ", "my number is ", "tel. ", "reach us on "),
     ("555-123-4567", "(030) 555 0199", "212.555.0143", "0171 555 0123", "(212) 555-0143")),
    (True, ("", "mail ", "contact: ", "write to "),
     ("name (at) site (dot) com", "jo.smith[at]host.org", "info (at) firm.net", "ann [at] shop [dot] de", "a-b(at)c-d.eu")),
    (False, ("order ", "version ", "page ", "id ", "no. "),
     ("555-123-4567", "100-200-3000", "10.200.300", "4000 123 456", "12345678901")),
    (False, ("", "number ", "of "), ("4111 1111 1111 1112", "9807915762804491", "1234567890123", "2024-01-15 10 30", "300.1.2.3")),
    (False, ("", "we ", "please "), ("look (at) this . then", "meet (at) noon . bring")),
]


def luhn(number: Column) -> Column:
    """Whether a text of digits has the right check digit."""
    each = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                       .otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """Whether a match of a base pattern has a valid form."""
    n = F.length(digits(match))
    return {"email": F.lit(True), "ip": match.rlike(rf"^(?:{_PART}\.){{3}}{_PART}$"),
            "card": F.when(n.between(12, 19), luhn(digits(match))).otherwise(False), "phone": n.between(9, 15)}[kind]


def _features(match: Column, before: Column, after: Column) -> dict[str, Column]:
    count = lambda pattern: F.regexp_count(match, F.lit(pattern)).cast("double")
    near = F.lower(before)
    return {
        "length": F.length(match).cast("double"), "digits": count("[0-9]"), "letters": count("[A-Za-z]"),
        "blanks": count(" "), "dots": count(r"\."), "dashes": count("-"), "at": count("(?i)@|[(\\[]at"), "plus": count(r"\+"),
        "groups": count("[0-9]+"), "first_group": F.length(F.regexp_extract(match, "^[^0-9]*([0-9]*)", 1)).cast("double"),
        "glued": before.rlike(r"\S$").cast("double"), "followed": after.rlike(r"^[^\s.,;:!?)]").cast("double"),
        "numbers_near": F.regexp_count(before, F.lit("[0-9]+")).cast("double"),
        **{f"word{i}": near.rlike(rf"\b(?:{words})\W*\w*\W*$").cast("double") for i, words in enumerate(_CONTEXT)},
    }


def _described(spans: DataFrame) -> DataFrame:
    # Prefixed, or the feature "at" would replace the number of the row.
    return spans.withColumns({f"feature_{k}": c for k, c in _features(F.col("match"), F.col("before"), F.col("after")).items()})


def _assembled(described: DataFrame) -> DataFrame:
    features = [c for c in described.columns if c.startswith("feature_")]
    return VectorAssembler(inputCols=features, outputCol="features").transform(described)


def _undisputed(spans: DataFrame) -> DataFrame:
    """Spans that overlap none of a better form in their text."""
    form = (F.when(F.col("valid"), 2).when(F.col("kind").isin(len(BASE), len(BASE) + 1), 1).otherwise(0))
    so_far, from_here = (Window.partitionBy("at").orderBy(o) for o in (F.asc("start"), F.desc("start")))

    def meets(least: int) -> Column:
        better = F.col("form") >= least
        return F.coalesce(F.max(F.when(better, F.col("end"))).over(so_far) > F.col("start"), F.lit(False)) | F.coalesce(
            F.min(F.when(better, F.col("start"))).over(from_here) < F.col("end"), F.lit(False))

    spans = spans.withColumn("form", form).withColumns({"under_valid": meets(2), "under_form": meets(1)})
    return spans.where((F.col("form") == 2) | ~F.col("under_valid") & ((F.col("form") == 1) | ~F.col("under_form")))


def _training_rows(spans: DataFrame) -> DataFrame:
    """(features, label, held_out, n, weight): what the trees learn from, with ``n`` spans in a row."""
    columns = ["match", "before", "after", "valid"]
    local = F.regexp_replace("match", r"^\+[0-9]{1,3}[\x20.-]*", "")
    phones = spans.where(F.col("valid") & (F.col("kind") == list(BASE).index("phone"))).withColumn("match", local)
    known = spans.where(F.col("kind") < len(BASE)).select(columns).union(
        phones.where(F.col("match").rlike(f"^{_LOCAL_PHONE}$")).select(columns))
    fixed = [(m, b, "", good) for good, before, own in EXAMPLES for b, m in product(before, own)]
    examples = spans.sparkSession.createDataFrame(fixed, "match string, before string, after string, valid boolean")

    def alike(rows: DataFrame) -> DataFrame:
        rows = _described(rows).withColumns({
            "label": F.col("valid").cast("double"), "held_out": F.pmod(F.xxhash64("match", "before"), F.lit(4)) == 0})
        return rows.groupBy([c for c in rows.columns if c not in columns]).agg(F.count("*").alias("n"))

    corpus = materialize(alike(known))
    rows, n = corpus.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # The examples weigh a tenth of the corpus's spans at least, so that many spans don't drown them.
    each = max(1.0, n / 10 / len(fixed))
    both = corpus.withColumn("weight", F.col("n").cast("double")).unionByName(alike(examples).withColumn("weight", F.col("n") * each))
    return _assembled(both.repartition(2 + rows // 50_000)).select("features", "label", "held_out", "n", "weight")


def _fit(spans: DataFrame, precision: float):
    """The trees, and the probability from which a span is reported; None if none keeps the precision."""
    chosen = materialize(_training_rows(spans))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="weight").fit(chosen.where("not held_out"))
    scores = (trees.transform(chosen.where("held_out"))
              .groupBy(F.floor(vector_to_array("probability")[1] * 100).alias("p"))
              .agg(F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")).orderBy(F.desc("p")).collect())
    threshold, good, n = None, 0, 0
    for row in scores:  # at most 101 steps
        good, n = good + row["good"], n + row["n"]
        if good >= precision * n:
            threshold = row["p"]
    if threshold is None:
        return None
    below = max((row["p"] for row in scores if row["p"] < threshold), default=threshold - 1)
    return trees, max(below + 1, (below + threshold) / 2) / 100  # halfway to the spans that were left out


def find_personal_data(docs: DataFrame, text: str = "text", precision: float = 0.98,
                       carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """For each row of ``docs``, an array of spans for each base kind, and ``more``.

    ``row`` holds the columns named by ``carry``.
    """
    kinds = BASE | LOOSE
    texts = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*carry).alias("row"), texts.alias("text"), texts.rlike(r"[0-9][\x20.-]?[0-9]|\+[0-9]|@|[(\[][Aa][Tt]").alias("some"))
    none = F.array().cast("array<struct<start:long,end:long,match:string,before:string,after:string>>")

    def proposed(k: int, name: str) -> Column:
        spans = F.when(F.col("some"), matches(F.col("text"), kinds[name])).otherwise(none)
        right = lambda s: valid(name, s["match"]) if name in BASE else F.lit(False)
        return F.transform(spans, lambda s: s.withField("kind", F.lit(k)).withField("valid", right(s)))

    worth = lambda s: s["valid"] | (F.length(digits(s["match"])) >= 7) | (s["kind"] == len(BASE))
    rows = materialize(rows.select(F.monotonically_increasing_id().alias("at"), "row", F.filter(F.concat(*[proposed(k, name) for k, name in enumerate(kinds)]), worth).alias("found")))

    spans = materialize(_undisputed(rows.select("at", F.explode("found").alias("s")).select("at", "s.*")))
    model = _fit(spans, precision)
    of = lambda k: F.filter("found", lambda s: (s["kind"] == k) & s["valid"])
    base = {name: of(k) for k, name in enumerate(BASE)}
    more = F.array().cast("array<struct<start:long,kind:int,end:long>>")
    if model:
        trees, threshold = model
        judged = trees.transform(_assembled(_described(spans.where(~F.col("valid"))))).where(vector_to_array("probability")[1] >= threshold)
        added = judged.groupBy("at").agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
        rows, more = rows.join(added, "at", "left"), F.coalesce("added", more)
    return rows.select("row", *[c.alias(k) for k, c in base.items()], more.alias("more"))


def report(found: DataFrame) -> DataFrame:
    """Counts of each kind of valid span, a digest of them, and all spans as text."""
    base = labelled({n: F.col(n) for n in BASE})
    return found.select("row.doc_id", *[F.size(n).cast("long").alias(f"n_{n}") for n in BASE],
                        F.sha2(joined(base, list(BASE)), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat(base, "more")), list(BASE | LOOSE)).alias("spans"))
