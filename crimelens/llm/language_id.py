"""Language of whole texts: the family first, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm.common import stored
from crimelens.sources.tables import table_path

UNDETERMINED = "und"
# Families of the languages that a corpus is likely to hold. Any other language is a family by itself.
FAMILIES: dict[str, str] = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "sk": "slavic", "bg": "slavic",
}
# Labelled documents that each language gives to the training sample at most.
TRAINING_ROWS_PER_LANGUAGE = 1_000
# Hash bins of the byte trigrams.
FEATURES = 2_048

Pair = tuple[str, str, np.ndarray, float]


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams in the lower-cased text; a vector of length 1."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = (raw[:-2] * np.uint32(0x9E3779B1)) ^ (raw[1:-1] * np.uint32(0x85EBCA77)) ^ (raw[2:] * np.uint32(0xC2B2AE3D))
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(21)
    counts = np.bincount(codes, minlength=FEATURES)
    return np.sqrt(counts / len(codes))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [features(t.as_py()) for t in batch.column(1)]
        ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * FEATURES)
        rows = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.empty(0), *values])))
        yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["label", "features"])


def _fit_pairs(sample: DataFrame, names: list[str]) -> list[Pair]:
    """One linear support vector machine for every two ``names`` in column ``name``."""
    out = []
    for a, b in combinations(names, 2):
        rows = sample.where(F.col("name").isin(a, b)).select(
            "features", (F.col("name") == b).cast("double").alias("label")
        )
        model = LinearSVC(maxIter=15, regParam=1e-3, standardization=False).fit(rows)
        out.append((a, b, model.coefficients.toArray(), float(model.intercept)))
    return out


class LanguageModel:
    """Linear separators between families and, in each family, between its languages."""

    def __init__(self, families: Mapping[str, list[str]], between: list[Pair], within: Mapping[str, list[Pair]]):
        self.families, self.between, self.within = dict(families), between, dict(within)

    @staticmethod
    def _choose(x: np.ndarray, names: list[str], pairs: list[Pair]) -> tuple[str, float]:
        """The name with most pair wins (then the larger margins), and its confidence from 0.5 to 1."""
        votes = {n: [0, 0.0, 1.0] for n in names}
        for a, b, weights, bias in pairs:
            margin = float(x @ weights) + bias
            sure = 1 / (1 + np.exp(-4 * abs(margin)))
            winner, loser = (b, a) if margin > 0 else (a, b)
            votes[winner][0] += 1
            votes[winner][1] += abs(margin)
            votes[loser][1] -= abs(margin)
            votes[winner][2] = min(votes[winner][2], sure)
        best = max(names, key=lambda n: (votes[n][0], votes[n][1]))
        return best, votes[best][2]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and a score from 0 to 1; ``und`` and 0 without any letter."""
        if not text or not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = features(text)
        family, sure = self._choose(x, list(self.families), self.between)
        language, surer = self._choose(x, self.families[family], self.within[family])
        return language, float(sure * surer)


def train_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Fit the model on a bounded sample: per language, up to ``rows_per_language`` different texts of smallest hash.

    Rows with a NULL text or label teach nothing. Without any labelled text the
    model answers ``und`` to everything; a single language is always predicted.
    """
    labelled = docs.select(F.col(lang_col).cast("string").alias("label"), F.col(text_col).cast("string").alias("text"))
    labelled = labelled.where("label is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    # Twice the texts wanted pass a first cut by hash, so that no task ever sorts a language's whole share.
    # Copies pass or fail together, so only different texts count.
    texts = {r["label"]: r["count"] for r in labelled.select("label", "hash").distinct().groupBy("label").count().collect()} or {"": 1}
    shares = F.create_map(*[F.lit(x) for label, n in texts.items() for x in (label, 2.0 * rows_per_language / n)])
    position = (F.shiftright("hash", 11) + (1 << 52)) / float(1 << 53)
    order = Window.partitionBy("label").orderBy("hash")
    chosen = (
        labelled.where(position < F.element_at(shares, F.col("label")))
        .dropDuplicates(["label", "hash"])
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= rows_per_language)
        .select("label", "text")
    )
    sample = stored(chosen.mapInArrow(_feature_rows, "label string, features array<double>"), "languages").select(
        "label", array_to_vector("features").alias("features")
    )
    languages = sorted(r["label"] for r in sample.select("label").distinct().collect())
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(FAMILIES.get(language, language), []).append(language)
    family = F.lit(None).cast("string")
    for name, members in families.items():
        family = F.when(F.col("label").isin(members), name).otherwise(family)
    sample = sample.coalesce(4).cache()
    between = _fit_pairs(sample.withColumn("name", family), list(families))
    within = {f: _fit_pairs(sample.withColumn("name", F.col("label")), members) for f, members in families.items()}
    sample.unpersist()
    return LanguageModel(families, between, within)


def language_of(model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a whole text.

    A text that is NULL or has no letter is ``und`` with score 0. The score is
    the product of the confidences in the family and in the language.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Marked so that a filter on the answer can't make Spark ask twice.
    return predict.asNondeterministic()(text.cast("string"))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, by a model trained on those that are not held out."""
    model = train_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_languages_job(spark: SparkSession, base: str) -> DataFrame:
    """Language of every row of the ``documents`` table."""
    return document_languages(spark.read.parquet(table_path(base, "documents")))
