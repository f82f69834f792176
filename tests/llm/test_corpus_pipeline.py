import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def stages(spark, base):
    """What every stage of the pipeline returns, in order."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    out = [docs]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, base), f"test-{name}")
        out.append(docs)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_stage_works_on_all_that_the_one_before_kept(spark, data_root, scale):
    docs, named, single, far, mixed, packed = stages(spark, f"{data_root}/{scale}")
    for kept in (named, single, far, mixed):
        assert kept.columns == docs.columns
    assert named.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()
    lowered = F.lower("text")
    assert single.select(lowered).distinct().count() == named.select(lowered).distinct().count()
    assert 0 < far.count() <= single.count()
    assert far.join(single, "doc_id", "left_anti").count() == 0
    ids = lambda df: {r[0] for r in df.select("doc_id").distinct().collect()}
    assert ids(packed) == ids(mixed) <= ids(far)


def test_one_row_of_every_text_stays_whatever_its_id(spark):
    # Made-up texts: repeated rows, copies without an id, and an id that two different texts share.
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "same"), (1, "same"), (None, "no id"), (None, "NO id"), (5, "copy"), (7, "copy"), (5, "another text")]
    rows += [(9, long), (None, long + " end"), (8, "start " + long), (9, "a text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.stored(corpus_pipeline.drop_exact_copies(spark, docs, ""), "test-single")
    kept = sorted((r.doc_id or 0, r.text.lower()) for r in single.collect())
    others = [(0, "no id"), (1, "same"), (5, "another text"), (7, "copy"), (9, "a text of its own")]
    assert kept == sorted([*others, (0, long + " end"), (8, "start " + long), (9, long)])
    far = corpus_pipeline.drop_near_copies(spark, single, "")
    assert sorted((r.doc_id or 0, r.text.lower()) for r in far.collect()) == sorted([*others, (8, "start " + long)])


def test_unlabelled_corpora_keep_every_text_with_a_letter(spark):
    rows = [(n, f"text {n}", None) for n in range(20)] + [(20, "1 2 3", None), (21, None, None), (22, "", None)]
    kept = corpus_pipeline.identify(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert sorted(map(tuple, kept)) == rows[:20]
    labelled = [(n, f"the text number {n} of all", "xx" if n == 3 else "en") for n in range(30)] + [(40, "the text of all", None)]
    kept = corpus_pipeline.identify(spark, spark.createDataFrame(labelled, "doc_id long, text string, lang string"), "").collect()
    assert sorted(map(tuple, kept))[:30] == labelled[:30] and sorted(map(tuple, kept))[30][2] in ("en", "xx")


def test_empty_table(spark, data_root, scratch):
    spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
