import datetime
import math

import pytest
from pyspark.ml import PipelineModel

from crimelens.plans.closure import learn_closure, score_closure
from crimelens.sources.tables import CRIME_SCHEMA


def reports(spark, *rows):
    """Report rows with the given fields; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in CRIME_SCHEMA) for r in rows], CRIME_SCHEMA)


def counted(spark, rows):
    """``rows``, and an accumulator of how many of them were read."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), seen


def test_the_rows_to_learn_from_are_prepared_once(spark, scratch):
    rows, seen = counted(spark, reports(spark, *(dict(dr_no=n, crm_cd=n % 3, status_desc="UNK" if n % 2 else "Adult Arrest") for n in range(60))))
    learn_closure(rows)
    assert seen.value == 60


def test_closure_model_is_saved_and_ignores_status_and_number(spark, scratch):
    old = [dict(dr_no=n, crm_cd=510 + n % 2, status_desc="Adult Arrest" if n % 10 < (8 if n % 2 else 2) else "Invest Cont") for n in range(400)]
    learn_closure(reports(spark, *old, dict(dr_no=1))).write().overwrite().save(f"{scratch}/model")
    new = [
        dict(dr_no=1, crm_cd=510, status="IC", status_desc="Invest Cont"), dict(dr_no=2, crm_cd=510, status="AA", status_desc=" Adult Arrest"),
        dict(dr_no=3, crm_cd=511, status_desc="UNK "), dict(dr_no=4, crm_cd=999, area=77, vict_sex="?", status_desc=""), dict(dr_no=5),
    ]
    got = {r["dr_no"]: r for r in score_closure(PipelineModel.load(f"{scratch}/model"), reports(spark, *new)).collect()}
    assert [got[n]["is_closed"] for n in (1, 2, 3, 4)] == [False, True, False, True] and 5 not in got
    assert got[1]["closed_probability"] == got[2]["closed_probability"]
    assert got[1]["closed_probability"] == pytest.approx(0.2, abs=0.05) and got[3]["closed_probability"] == pytest.approx(0.8, abs=0.05)
    assert 0 < got[4]["closed_probability"] < 1
    with pytest.raises(ValueError):
        learn_closure(reports(spark, dict(dr_no=1)))


def test_closure_scores_beat_or_match_shares(spark, small_dir):
    from crimelens.plans.closure import case_closure_scores_job
    from crimelens.sources.tables import crime_extract

    scored = case_closure_scores_job(spark, small_dir).collect()
    later = {r["dr_no"] for r in crime_extract(spark, small_dir, "2020_2025").select("dr_no").collect()}
    old = [
        r["status_desc"].strip() not in ("UNK", "Invest Cont")
        for r in crime_extract(spark, small_dir, "2010_2019").select("dr_no", "status_desc").collect()
        if r["status_desc"] is not None and r["dr_no"] not in later
    ]
    share = sum(old) / len(old)
    loss = lambda p, closed: -math.log(p if closed else 1 - p)
    mine = sum(loss(r["closed_probability"], r["is_closed"]) for r in scored) / len(scored)
    assert mine <= 1.05 * sum(loss(share, r["is_closed"]) for r in scored) / len(scored)
