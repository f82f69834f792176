"""How likely a case is to be closed, learned from older reports."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.bands import age_band
from crimelens.operators.joins import broadcast_if_small
from crimelens.plans.curation import is_closed, minute_of_day
from crimelens.sources.storage import job_dir, stored
from crimelens.sources.tables import CRIME_EXTRACTS, crime_extract

# What a case is judged by: never its status, nor its number.
FACTS = ("offense", "area", "premises", "weapon", "victim_sex", "victim_age", "hour")
HASHED_FEATURES = 1 << 12
# Scores stay this far from certainty, which no record of the past can prove.
MARGIN = 1e-4


def case_facts(reports: DataFrame) -> DataFrame:
    """``reports`` with the facts as text; what is missing is a value of its own."""
    text = lambda c: F.coalesce(c.cast("string"), F.lit("none"))
    return reports.withColumns(
        {
            "__offense": text(F.col("crm_cd")),
            "__area": text(F.col("area")),
            "__premises": text(F.col("premis_cd")),
            "__weapon": text(F.col("weapon_used_cd")),
            "__victim_sex": text(F.col("vict_sex")),
            "__victim_age": age_band("vict_age"),
            "__hour": text(F.floor(minute_of_day("time_occ") / 60)),
        }
    )


def learn_closure(reports: DataFrame) -> PipelineModel:
    """A logistic model of ``is_closed`` from the case's facts; reports without a status teach nothing."""
    learning = case_facts(reports.withColumn("__closed", is_closed().cast("double")).where("__closed is not null"))
    columns = [f"__{c}" for c in FACTS]
    # Stored, since learning reads the rows again and again.
    learning = stored(learning.select("__closed", *columns), "closure-facts")
    if learning.isEmpty():
        raise ValueError("no report with a status to learn from")
    hasher = FeatureHasher(inputCols=columns, outputCol="__features", numFeatures=HASHED_FEATURES)
    model = LogisticRegression(featuresCol="__features", labelCol="__closed", maxIter=30, regParam=1e-4, standardization=False)
    return Pipeline(stages=[hasher, model.setProbabilityCol("__probability").setRawPredictionCol("__raw").setPredictionCol("__guess")]).fit(learning)


def score_closure(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """``dr_no, is_closed, closed_probability`` for every report with a status, repeats included."""
    known = case_facts(reports.withColumn("is_closed", is_closed()).where("is_closed is not null"))
    chance = vector_to_array("__probability")[1]
    return model.transform(known).select(
        "dr_no", "is_closed", F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), chance)).alias("closed_probability")
    )


def case_closure_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Learn from the first extract's reports that weren't issued again, save the model, and score the later extract with it."""
    earlier, later = (crime_extract(spark, base, label) for label in CRIME_EXTRACTS)
    again = broadcast_if_small(later.select("dr_no").distinct())
    path = f"{job_dir(spark, 'case_closure_scores', base)}/model"
    learn_closure(earlier.join(again, "dr_no", "left_anti")).write().overwrite().save(path)
    return score_closure(PipelineModel.load(path), later)
