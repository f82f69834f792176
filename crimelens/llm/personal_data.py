"""Spans of personal data: exact patterns, and further candidates chosen by boosted trees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm.common import stored
from crimelens.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")


class Generator(NamedTuple):
    """A pattern that proposes spans of one kind; those of a ``sure`` one only have to be valid."""

    kind: str
    sure: bool
    pattern: str
    cue: str


# Runs are possessive and start only where a run starts, so long runs take linear time.
GENERATORS = (
    Generator(
        "email",
        True,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Generator("ip", True, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    Generator("card", True, r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+(?<=[0-9][ -]?[0-9])", ""),
    Generator("phone", True, r"\+[0-9][ ().0-9-]+[0-9]", "+"),
    Generator(
        "email",
        False,
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z0-9-]++)++",
        "",
    ),
    Generator("card", False, r"(?<![A-Za-z0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![A-Za-z0-9])", ""),
    Generator("phone", False, r"(?<![A-Za-z0-9.+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9.-])", ""),
)

# Candidates that the trees learn from at most, and the share of valid ones among all that score above a threshold.
TRAINING_CANDIDATES = 20_000
MIN_PRECISION = 0.95
FEATURES = (
    "kind_number", "length", "digits", "letters", "groups", "first_digit",
    "space_before", "space_after", "letter_before", "digit_near", "cue_word",
)


def _valid(kind: Column, span: Column) -> Column:
    """Whether a span has what its kind demands: byte-sized parts, a Luhn checksum, or a number of digits."""
    digits = F.regexp_replace(span, "[^0-9]", "")
    parts = F.forall(F.split(span, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    count = F.length(digits)
    return (
        F.when(kind == "ip", parts)
        .when(kind == "card", count.between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", count.between(9, 15))
        .otherwise(F.lit(True))
    )


def _places(generator: int, matches: str, pattern: str) -> Column:
    """Each match of a generator with the piece of text before it; a last entry has the text after all."""
    piece = lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(30)).alias("tail"), F.left(p, F.lit(10)).alias("head"))
    pieces = F.when(F.size(matches) > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>"))
    return F.transform(
        F.arrays_zip(F.col(matches).alias("span"), F.transform(pieces, piece).alias("piece")),
        lambda x, i: F.struct(F.lit(generator).alias("generator"), i.alias("at"), x["span"].alias("span"), x["piece"].alias("piece")),
    )


def _candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per proposed span with its place and surroundings; a document without any has one row of NULLs.

    A pattern's matches and the pieces between them alternate, so a running sum
    of their lengths gives each match its place in code points.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    ).withColumn("content", F.xxhash64("doc_id", "text"))
    none = F.array().cast("array<string>")
    has_digit = F.col("text").rlike("[0-9][^a-zA-Z]*[0-9]")
    matches = {}
    for n, g in enumerate(GENERATORS):
        worth = F.contains("text", F.lit(g.cue)) if g.cue else F.lit(True)
        if g.kind != "email":
            worth = worth & has_digit
        elif not g.sure:
            worth = F.col("text").rlike(r"[\[(](?:at|AT)[\])]")
        matches[f"m{n}"] = F.when(worth, F.regexp_extract_all("text", F.lit(g.pattern), F.lit(0))).otherwise(none)
    rows = rows.withColumns(matches)
    spans = [_places(n, f"m{n}", g.pattern) for n, g in enumerate(GENERATORS)]
    found = rows.select("row", "doc_id", "content", F.explode_outer(F.concat(*spans)).alias("s")).select("row", "doc_id", "content", "s.*", "s.piece.*")
    by_place = Window.partitionBy("row", "generator").orderBy("at")
    length = F.coalesce(F.length("span"), F.lit(0))
    return (
        found.withColumn("end", F.sum(F.col("gap") + length).over(by_place))
        .withColumn("after", F.lead("head").over(by_place))
        .withColumn("start", F.col("end") - length)
        .where("span is not null or at is null or at = 0")
        .select("row", "doc_id", "content", "generator", "span", "start", "end", F.col("tail").alias("before"), "after")
    )


def _with_features(spans: DataFrame) -> DataFrame:
    """Format and context of each span as numbers, without the checks that ``valid`` makes."""
    number = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    cue = r"(?i)(mail|contact|phone|tel|call|fax|card|visa|ip|host|address)\W*$"
    return spans.withColumns(
        {
            "kind_number": number(F.array_position(F.lit(list(KINDS)), F.col("kind"))),
            "length": number(F.length("span")),
            "digits": number(F.length(F.regexp_replace("span", "[^0-9]", ""))),
            "letters": number(F.length(F.regexp_replace("span", "[^A-Za-z]", ""))),
            "groups": number(F.size(F.split("span", "[^A-Za-z0-9]+"))),
            "first_digit": number(F.regexp_extract("span", "[0-9]", 0).try_cast("int")),
            "space_before": number((F.length("before") == 0) | F.col("before").rlike(r"\s$")),
            "space_after": number((F.length("after") == 0) | F.col("after").rlike(r"^\s")),
            "letter_before": number(F.col("before").rlike(r"\p{L}$")),
            "digit_near": number(F.concat("before", "after").rlike("[0-9]")),
            "cue_word": number(F.col("before").rlike(cue)),
        }
    )


def _thresholds(scored: DataFrame) -> dict[str, float]:
    """Per kind, the lowest score from which on nearly all candidates are valid; no entry if there is none.

    One more invalid candidate is assumed than was seen, so a few lucky ones don't set a threshold.
    """
    bins = (
        scored.groupBy("kind", F.floor(F.col("score") * 100).alias("bin"))
        .agg(F.count(F.lit(1)).alias("all"), F.sum(F.col("valid").cast("long")).alias("good"))
        .collect()
    )
    out = {}
    for kind in KINDS:
        rows, good = 1, 0
        for r in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["bin"]):
            rows, good = rows + r["all"], good + r["good"]
            if good >= MIN_PRECISION * rows:
                out[kind] = r["bin"] / 100
    return out


def _select_further(spans: DataFrame) -> DataFrame:
    """Spans of the unsure generators: all valid ones, and invalid ones that stand where valid ones do.

    A number that fails its check may be a mistyped one. Boosted trees learn on a
    bounded sample how likely a candidate of a given format and context is to be
    valid: about one in ten for order numbers, nearly always for card numbers. An
    invalid candidate is taken if its score reaches its kind's threshold. A
    fifth of the documents is left for the thresholds, which count all its
    candidates of the same generators. Other rows can't cost a valid span its
    place, since valid ones need no score.
    """
    unsure = spans.where("not sure")
    columns = ("row", "span", "start", "end", "kind")
    valid = unsure.where("valid").select(*columns, F.lit(1.0).alias("score"))
    if unsure.where("not valid").isEmpty():
        return valid
    featured = _with_features(unsure)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    place = ("content", "generator", "start")
    sample = stored(
        featured.where(~fold).withColumn("order", F.xxhash64(*place)).orderBy("order", *place).limit(TRAINING_CANDIDATES), "pii-sample"
    ).coalesce(1)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learn = assembler.transform(sample.withColumn("label", F.col("valid").cast("double"))).select("features", "label")
    if learn.select("label").distinct().count() < 2:
        return valid
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=7).fit(learn)
    score = lambda df: model.transform(assembler.transform(df)).withColumn("score", vector_to_array("probability")[1])
    limits = _thresholds(score(featured.where(fold)))
    reached = F.lit(False)
    for kind, value in limits.items():
        reached = reached | ((F.col("kind") == kind) & (F.col("score") >= value))
    return valid.union(score(featured.where("not valid")).where(reached).select(*columns, "score")) if limits else valid


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text: ``doc_id, base, further`` with one row per document.

    ``base`` holds the spans of the exact patterns for e-mail addresses, IP
    addresses, card numbers and phone numbers: leftmost matches per kind that
    pass the kind's check. ``further`` holds spans that those miss. Looser
    generators propose overlapping ones, such as a card number beside other
    digits or ``name [at] host [dot] org``. Those that pass the check are taken.
    The others, such as a card number with a wrong digit, are scored by boosted
    trees from format and context, and a threshold per kind, calibrated on
    held-out documents, selects them. They never overlap a base span or each
    other, and valid ones go first. Both are arrays of
    ``start, kind_at, end, kind, span`` in order; places count code points from
    0 and ``end`` is exclusive.

    A NULL text is empty. Repeated rows each get a row. An empty table gives an
    empty result. How the rows are partitioned changes nothing. Only built-in expressions run on the data.
    """
    found = stored(_candidates(docs, id_col, text_col), "pii")
    kinds, sure = F.lit([g.kind for g in GENERATORS]), F.lit([g.sure for g in GENERATORS])
    spans = (
        found.where("span is not null")
        .withColumn("kind", F.element_at(kinds, F.col("generator") + 1))
        .withColumn("sure", F.element_at(sure, F.col("generator") + 1))
        .withColumn("valid", F.coalesce(_valid(F.col("kind"), F.col("span")), F.lit(False)))
    )
    place = F.struct("start", F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("kind_at"), "end", "kind", "span")
    base = spans.where("sure and valid").select("row", place.alias("place"), F.lit(None).cast("double").alias("score"))
    further = _select_further(spans).select("row", place.alias("place"), "score")
    everyone = found.select("row", "doc_id").distinct()
    per_row = base.union(further).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("score").isNull(), F.col("place")))).alias("base"),
        F.array_sort(F.collect_list(F.when(F.col("score").isNotNull(), F.struct((-F.col("score")).alias("worse"), "place")))).alias("more"),
    )
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    free = F.filter(
        "more",
        lambda m: ~F.exists("base", lambda b: overlaps(b, m["place"]))
        & ~F.exists("more", lambda o: (o < m) & overlaps(o["place"], m["place"])),
    )
    empty = F.array().cast(per_row.schema["base"].dataType)
    return everyone.join(per_row, "row", "left").select(
        "doc_id",
        F.coalesce("base", empty).alias("base"),
        F.coalesce(F.array_sort(F.transform(free, lambda m: m["place"])), empty).alias("further"),
    )


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts per kind of the base spans, their digest, and all spans as ``kind:start:end`` text."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(text(F.col("base")), 256).alias("base_sha256"),
        text(F.array_sort(F.concat("base", "further"))).alias("spans"),
    )


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every row of the ``documents`` table."""
    return personal_data_digest(find_personal_data(spark.read.parquet(table_path(base, "documents"))))
