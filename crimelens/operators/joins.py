"""Join operators: size-checked broadcast, normalised-name join, NULL-safe join
and the semi-join of a packed code list against a code set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimelens.functions.text import normalize_key, space_pieces, tokens

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000
# Largest code set that is tested inline against each row's tokens. The test
# costs time in proportion to the set size per row, so beyond this the
# semi-join runs as a shuffle join instead.
INLINE_CODE_SET_LIMIT = 512


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a large
    input and proves the bound on a small one.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    A larger side is returned as it is and the join shuffles on its keys, with
    adaptive execution splitting skewed partitions.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def join_on_normalized_name(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Equi-join on names compared upper-cased with outer spaces removed.

    ``right`` is the small side (a dimension such as the station list); it is
    broadcast when its size is proven small, so a hot name on the left side
    costs no shuffle skew. Unmatched names vanish for an inner join. The
    temporary key column is dropped from the result.
    """
    key = "__name_key"
    lhs = left.withColumn(key, normalize_key(left_col))
    rhs = broadcast_if_small(right.withColumn(key, normalize_key(right_col)), max_broadcast_rows)
    return lhs.join(rhs, key, how).drop(key)


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key`` where NULL matches NULL; the key appears once."""
    cond = left[key].eqNullSafe(right[key])
    joined = left.join(right, cond, how)
    others = [left[c] for c in left.columns if c != key] + [right[c] for c in right.columns if c != key]
    return joined.select(F.coalesce(left[key], right[key]).alias(key), *others)


def small_code_list(codes: DataFrame, code_col: str, max_codes: int) -> list[str] | None:
    """The distinct non-NULL codes of ``codes`` when there are at most ``max_codes``, else None.

    One bounded job fetches at most ``max_codes + 1`` values, so the size check
    and the fetch are the same step and a large table is never pulled whole.
    """
    distinct = codes.select(F.col(code_col).alias("__code")).where(F.col("__code").isNotNull()).distinct()
    found = [r["__code"] for r in distinct.limit(max_codes + 1).collect()]
    return sorted(found) if len(found) <= max_codes else None


def _token_hits(list_col: str, code_list: list[str]) -> Column:
    """The tokens of ``list_col`` that are in ``code_list`` (an ``InSet`` built once per task).

    Codes are non-empty and contain no white space, so splitting at single
    white-space characters finds exactly the whole tokens that are codes.
    """
    return F.filter(space_pieces(list_col), lambda t: t.isin(code_list))


def with_code_matches(
    df: DataFrame,
    list_col: str,
    codes: DataFrame,
    code_col: str = "code",
    out_col: str = "matched_codes",
    inline_limit: int = INLINE_CODE_SET_LIMIT,
) -> DataFrame:
    """Add ``out_col``: how many distinct whole tokens of ``list_col`` are in ``codes``.

    NULL or empty code lists give 0. Rows are never duplicated or dropped.

    A small code set (at most ``inline_limit`` codes, checked) is fetched once
    and each row's tokens are tested against it as a hash-set literal, which
    needs no shuffle of ``df``. A larger set is matched through the distinct
    code-list texts instead: tokens of each distinct text are joined to the
    codes, counted and joined back on the text, so every shuffle works on
    distinct values and partial aggregation absorbs hot texts.
    """
    code_list = small_code_list(codes, code_col, inline_limit)
    if code_list is not None:
        matched = F.size(F.array_distinct(_token_hits(list_col, code_list)))
        return df.withColumn(out_col, F.coalesce(F.when(F.col(list_col).isNotNull(), matched), F.lit(0)))
    distinct_codes = codes.select(F.col(code_col).alias("__code")).where(F.col("__code").isNotNull()).distinct()
    texts = df.select(F.col(list_col).alias("__list")).where(F.col("__list").isNotNull()).distinct()
    per_text = (
        texts.select("__list", F.explode(tokens("__list")).alias("__code"))
        .join(broadcast_if_small(distinct_codes), "__code")
        .groupBy("__list")
        .agg(F.count("*").cast("int").alias(out_col))
    )
    # Rows without a code list match nothing; they skip the join, so a large
    # share of NULL lists never lands in the one partition NULL keys hash to.
    listed = df.where(F.col(list_col).isNotNull())
    joined = listed.join(per_text, listed[list_col] == per_text["__list"], "left").drop("__list")
    unlisted = df.where(F.col(list_col).isNull()).withColumn(out_col, F.lit(None).cast("int"))
    return joined.unionByName(unlisted).withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)))


def semi_join_codes(
    df: DataFrame,
    list_col: str,
    codes: DataFrame,
    code_col: str = "code",
    inline_limit: int = INLINE_CODE_SET_LIMIT,
) -> DataFrame:
    """Keep each row once if any whole token of ``list_col`` is in ``codes``.

    With a small code set this is one filter in the scan's stage; a larger set
    goes through ``with_code_matches``.
    """
    code_list = small_code_list(codes, code_col, inline_limit)
    if code_list is not None:
        return df.where(F.exists(space_pieces(list_col), lambda t: t.isin(code_list)))
    marked = with_code_matches(df, list_col, codes, code_col, "__matched", inline_limit)
    return marked.where(F.col("__matched") > 0).drop("__matched")
