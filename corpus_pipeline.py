"""From raw documents to packed training batches.

Each stage takes ``(spark, docs, base)`` and works on everything that the stage
before it kept. All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.common import ascii_lower, stored
from crimelens.llm.exact_dedup import exact_duplicates
from crimelens.llm.language_id import UNDETERMINED, held_out, language_of, train_languages
from crimelens.llm.mixing import mix_documents
from crimelens.llm.near_dedup import SENT_IDS, near_duplicates
from crimelens.llm.packing import pack_documents
from crimelens.operators.joins import broadcast_if_small
from crimelens.sources.tables import table_path


def _compared() -> Column:
    """A document's text as exact deduplication compares it."""
    return ascii_lower(F.coalesce("text", F.lit("")))


def identify(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Name the language of texts that have no ``lang``; NULL texts and those without a letter go.

    Given labels stay. Where nothing is labelled there is nothing to learn from,
    and ``lang`` stays NULL. Repeated rows are judged alike.
    """
    model = train_languages(docs.where(~held_out()))
    found = F.col("__found.lang_pred")
    in_words = (found != UNDETERMINED) | F.col("text").rlike(r"\p{L}")
    named = docs.withColumn("__found", language_of(model, F.col("text"))).where(in_words)
    return named.withColumn("lang", F.coalesce("lang", F.when(found != UNDETERMINED, found))).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of every distinct text stays, also where rows repeat, lack an id or share it with another text."""
    found = exact_duplicates(docs, keep="max").where("group_size > 1")
    copied = stored(found.select(F.col("text_sha256").alias("__text"), F.col("keep_id").alias("__keep")).distinct(), "copied")
    copied = broadcast_if_small(copied)
    rows = docs.withColumn("__text", F.sha2(_compared(), 256))
    single = rows.join(copied, "__text", "left_anti").select(docs.columns)
    one_each = rows.join(copied, "__text").where(F.col("doc_id").eqNullSafe(F.col("__keep"))).dropDuplicates(["__text"])
    return single.union(one_each.select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of every group of near copies stays.

    Texts differ from each other here, so a text's hash stands for its row:
    ids may be missing or shared.
    """
    keyed = docs.withColumn("__key", F.xxhash64(_compared()))
    found = near_duplicates(keyed, id_col="__key").select(F.col("doc_id").alias("__key"), F.col("component_id").alias("__group"))
    found = stored(found, "near-groups")
    groups = found.where("__key <> __group").select("__group").distinct()
    members = stored(found.join(broadcast_if_small(groups, SENT_IDS), "__group"), "near-members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "__key")).alias("first")
    stays = keyed.select("__key", "doc_id").join(broadcast_if_small(members, SENT_IDS), "__key").groupBy("__group").agg(first)
    stays = stored(stays.select(F.col("first.__key").alias("__key")), "near-stays")
    dropped = stored(members.join(broadcast_if_small(stays, SENT_IDS), "__key", "left_anti").select("__key"), "dropped")
    return keyed.join(broadcast_if_small(dropped, SENT_IDS), "__key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each document as often as the target weights ask for; rows without an id once.

    Only documents that don't occur exactly once are looked up, so that few ids
    have to travel and texts stay where they are.
    """
    copies = mix_documents(docs).groupBy("doc_id").agg(F.max("copies").alias("__copies"))
    copies = stored(copies.where("__copies <> 1"), "copies")
    times = F.coalesce("__copies", F.lit(1)).cast("int")
    return docs.join(broadcast_if_small(copies, SENT_IDS), "doc_id", "left").withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mix as batches of padded sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's rows are stored before the next reads them."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"stage-{name}")
    return docs
