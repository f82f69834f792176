"""Shards of equal bytes from a k-d tree over document metadata."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.common import numbered, stored
from crimelens.sources.tables import table_path

# A dimension's value becomes VALUE_BITS bits; TIE_BITS more from the row's hash
# separate equal values, so a split can run through a value that many rows share.
VALUE_BITS = 20
TIE_BITS = 32
# Bins of one weight histogram.
BINS = 2048


@dataclass
class Node:
    """One node of a level: the shards it will become, and the cut being looked for.

    The cut lies between the codes ``low`` and ``high`` of dimension ``dim``;
    ``below`` bytes lie under ``low``, and ``goal`` should lie under the cut.
    """

    shards: int
    dim: int = 0
    goal: float = 0.0
    low: int = 0
    high: int = -1
    below: float = 0.0
    found: bool = True


def _dimension_codes(docs: DataFrame, dims: Mapping[str, Column], tie: Column) -> list[Column]:
    """Each dimension as a whole number: scaled value in the high bits, the row's hash in the low ones.

    Numbers are scaled between the table's smallest and largest value; any
    other type is placed by its hash, which keeps equal values together. NULL
    is its own value, 0.
    """
    typed = docs.select(*[c.alias(n) for n, c in dims.items()])
    numeric = [n for n, t in typed.dtypes if t in ("tinyint", "smallint", "int", "bigint", "float", "double")]
    ends = [f(F.col(n).cast("double")).alias(f"{n}_{f.__name__}") for n in numeric for f in (F.min, F.max)]
    found = typed.agg(*ends).first().asDict() if ends else {}
    top = (1 << VALUE_BITS) - 2
    codes = []
    for name, col in dims.items():
        if name in numeric:
            low, high = found[f"{name}_min"], found[f"{name}_max"]
            span = (high - low) if low is not None and high > low else 1.0
            value = 1 + F.floor((col.cast("double") - F.lit(low or 0.0)) / F.lit(span) * top)
        else:
            value = 1 + F.pmod(F.xxhash64(col), F.lit(top))
        codes.append(F.coalesce(value.cast("long"), F.lit(0)) * F.lit(1 << TIE_BITS) + tie)
    return codes


def _of_node(values: list[int]) -> Column:
    """The entry of ``values`` for the row's node."""
    return F.element_at(F.lit(values).cast("array<long>"), F.col("node") + 1)


def _find_cuts(rows: DataFrame, nodes: list[Node], dims: int) -> None:
    """Set the cut of every node with shards to divide, as the highest code on its left side."""
    codes = [F.element_at("codes", i + 1) for i in range(dims)]
    extents = rows.groupBy("node").agg(
        F.sum("size").alias("size"), F.array(*map(F.min, codes)).alias("low"), F.array(*map(F.max, codes)).alias("high")
    )
    for r in extents.collect():
        node = nodes[r["node"]]
        if node.shards > 1:
            widths = [(high >> TIE_BITS) - (low >> TIE_BITS) for low, high in zip(r["low"], r["high"])]
            node.dim = widths.index(max(widths))
            node.low, node.high = r["low"][node.dim], r["high"][node.dim]
            node.goal = r["size"] * (node.shards // 2) / node.shards
            node.below, node.found = 0.0, False
    while not all(n.found for n in nodes):
        steps = [max(1, -(-(n.high - n.low + 1) // BINS)) for n in nodes]
        code = F.element_at("codes", _of_node([n.dim + 1 for n in nodes]).cast("int"))
        bins = (
            rows.where(_of_node([int(not n.found) for n in nodes]) == 1)
            .select("node", "size", code.alias("code"), *[
                _of_node(v).alias(k)
                for k, v in {"low": [n.low for n in nodes], "high": [n.high for n in nodes], "step": steps}.items()
            ])
            .where("code between low and high")
            .groupBy("node", F.expr("(code - low) div step").alias("bin"))
            .agg(F.sum("size").alias("weight"), F.count(F.lit(1)).alias("rows"))
            .collect()
        )
        open_nodes = {i for i, n in enumerate(nodes) if not n.found}
        for r in sorted(bins, key=lambda r: (r["node"], r["bin"])):
            node, step = nodes[r["node"]], steps[r["node"]]
            if r["node"] not in open_nodes:
                continue
            if node.below + r["weight"] < node.goal:
                node.below += r["weight"]
                continue
            open_nodes.discard(r["node"])
            node.low += r["bin"] * step
            node.high = min(node.high, node.low + step - 1)
            if r["rows"] == 1 or step == 1:
                # The row at the cut goes to the side that it leaves nearer to the goal.
                if node.below + r["weight"] - node.goal > node.goal - node.below:
                    node.high = node.low - 1
                node.found = True
        for i in open_nodes:  # nothing reached the goal: no bytes at all
            nodes[i].found = True


def kd_shards(
    docs: DataFrame,
    dims: Mapping[str, Column],
    size: Column,
    shards: int | None = None,
    target_bytes: int | None = None,
    keep: Mapping[str, Column] | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Deal documents over shards of nearly equal size that keep like metadata together.

    A k-d tree starts with all documents. Each node is cut along the metadata
    dimension in ``dims`` that is widest there, at the value where the bytes on
    both sides fit the shards to come (the weighted median for an even number).
    It ends when a node is one shard: ``shards`` of them, or as many as bring
    the leaves to ``target_bytes``.

    All nodes of a level are cut together. A cut is found with a few weight
    histograms, each at most ``BINS`` rows per node on the driver, so no sort
    and no task sees a whole node. Equal values are separated by the row's
    hash; a table of one repeated value is still cut evenly. Two shards differ
    by about the largest document at most.

    NULL in a dimension is a value of its own, a NULL ``size`` counts 0. Rows
    equal in id and size fall into the same shard. With fewer documents than
    shards some shards stay empty; an empty table gives an empty result.

    Returns ``doc_id, size``, the columns of ``keep``, ``shard`` from 0 and
    ``slot``, the row's place in its shard, gapless from 0.
    """
    keep = dict(keep or {})
    tie = F.pmod(F.xxhash64(F.col(id_col), size), F.lit(1 << TIE_BITS))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            *[c.alias(n) for n, c in keep.items()],
            F.array(*_dimension_codes(docs, dims, tie)).alias("codes"),
            F.lit(0).alias("node"),
        ),
        "shards",
    )
    if shards is None:
        if not target_bytes:
            raise ValueError("give shards or target_bytes")
        shards = max(1, round((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    rows_left = not rows.isEmpty()
    nodes = [Node(shards)]
    while rows_left and any(n.shards > 1 for n in nodes):
        _find_cuts(rows, nodes, len(dims))
        left, right, below = [], [], []
        for n in nodes:
            left.append(len(below))
            below += [n] if n.shards == 1 else [Node(n.shards // 2), Node(n.shards - n.shards // 2)]
            right.append(len(below) - 1)
        code = F.element_at("codes", _of_node([n.dim + 1 for n in nodes]).cast("int"))
        goes_right = code > _of_node([n.high for n in nodes])
        node = F.when(goes_right, _of_node(right)).otherwise(_of_node(left)).cast("int")
        rows = stored(rows.withColumn("node", node), "shards")
        nodes = [Node(n.shards) for n in below]
    dealt = rows.select("doc_id", "size", *keep, F.col("node").alias("shard"))
    return numbered(dealt, ["shard"], ["doc_id", "size", *keep], "slot")


def document_shards_job(spark: SparkSession, base: str) -> DataFrame:
    """All documents over 40 shards of equal bytes, by source, language, length and id.

    A document's size is its text in UTF-8 plus 16 bytes for its record header.
    """
    docs = spark.read.parquet(table_path(base, "documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    dims = {"source": F.col("source"), "lang": F.col("lang"), "length": F.log1p("n_chars"), "id": F.col("doc_id")}
    size = F.octet_length(text) + 16
    out = kd_shards(docs, dims, size, shards=40, keep={"text_crc32": F.crc32(text.cast("binary"))})
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
