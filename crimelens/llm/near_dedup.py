"""Near-duplicate documents by a chosen-path set similarity join."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.common import stored
from crimelens.llm.components import connected_components
from crimelens.operators.joins import broadcast_if_small
from crimelens.sources.tables import table_path

SHINGLE_WORDS = 5
# Two sets are linked when 100 * |intersection| >= MIN_PERCENT * |union|.
MIN_PERCENT = 75
# Share of the linked pairs at exactly MIN_PERCENT that the trees must bring together.
TARGET_RECALL = 0.99999
# Largest node that is compared exhaustively, in documents and in shingles.
NODE_DOCS = 2048
NODE_SHINGLES = 2_000_000
# Documents of a large node that every one of its blocks is compared with.
PIVOTS = 4
# Counters that all shingles of a crowd are counted in, a power of two; those that share one count as equally common.
COUNTERS = 1 << 18
# Most documents whose ids are sent to every task, so that only the wanted texts leave the place where they are read.
SENT_IDS = 1_000_000

_RANDOM = np.random.default_rng(20_011)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEPS = np.array([pow(0xD6E8FEB86659FD93, i, 2**64) for i in range(SHINGLE_WORDS)], dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the text hash's base and of its inverse modulo 2**64, at least ``n`` of them."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _powers[i] = np.multiply.accumulate(out)
    return _powers[0], _powers[1]


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of ``text`` as sorted 64-bit hashes.

    Words are runs of characters other than space, tab and line breaks, with
    A-Z lower-cased. A text of one to four words is one shingle; a text without
    words has none. Every word is hashed from running sums over the whole text,
    so no Python code runs per word.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    solid = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers_to(len(raw) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * power[: len(raw)], dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * inverse[starts])
    width = min(SHINGLE_WORDS, len(words))
    last = len(words) - width + 1
    shingles = np.full(last, width, np.uint64)
    for i in range(width):
        shingles += words[i : last + i] * _STEPS[i]
    return np.unique(_mix(shingles))


def set_bits(shingles: np.ndarray) -> bytes:
    """Two to four bits per shingle of a set, with a bit set wherever a shingle falls."""
    size = max(64, 2 << len(shingles).bit_length())
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def possible_links(bits: list[bytes], sizes: list[int], min_percent: int = MIN_PERCENT) -> Iterator[tuple[int, np.ndarray]]:
    """Pairs of sets that may be linked, by their ``set_bits``: a position and later ones in an order of its own.

    Where the bits of two sets differ, one of them has a shingle that the other
    lacks. More such bits than linked sets have room for rule a link out, so no
    link is ever missed. Of sets that differ in width, the wider is folded;
    linked ones are at most one fold apart.
    """
    widths, count = np.array([len(b) for b in bits]), np.array(sizes)
    for width in np.unique(widths).tolist():
        here, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        rows = np.frombuffer(b"".join(bits[i] for i in here), np.uint64).reshape(len(here), -1)
        if len(wider):
            halves = np.frombuffer(b"".join(bits[i] for i in wider), np.uint64).reshape(len(wider), 2, -1)
            rows = np.concatenate([rows, halves[:, 0] | halves[:, 1]])
        at = np.concatenate([here, wider])
        for n in range(min(len(here), len(at) - 1)):
            differ = np.bitwise_count(rows[n + 1 :] ^ rows[n]).sum(axis=1, dtype=np.int64)
            one, others = count[at[n]], count[at[n + 1 :]]
            close = differ * (100 + min_percent) <= (one + others) * (100 - min_percent)
            close &= np.minimum(one, others) * 100 >= np.maximum(one, others) * min_percent
            if close.any():
                yield int(at[n]), at[n + 1 :][close]


def _sketches(functions: int):
    """Per document: its set's size, digest and bits, and the smallest shingle under each hash function."""
    factors = np.random.default_rng(20_012).integers(1, 2**63, functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, smallest, bits = [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py())
                sizes.append(len(found))
                digests.append(hashlib.md5(found.tobytes()).digest() if len(found) else None)
                smallest.append([(found * f).min().astype(np.int64) for f in factors] if len(found) else None)
                bits.append(set_bits(found) if len(found) else None)
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(smallest, pa.list_(pa.int64())), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "digest", "tokens", "bits"])

    return run


def _sets_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, once for every node that the document is in."""
    for batch in batches:
        nodes, docs, sets, held = [], [], [], 0
        for doc, text, own in zip(batch.column(0), batch.column(1), batch.column(2)):
            data = shingle_set(text.as_py()).tobytes()
            for node in own.as_py():
                nodes.append(node)
                docs.append(doc.as_py())
                sets.append(data)
                held += len(data)
                if held > 16_000_000:
                    yield _node_batch(nodes, docs, sets)
                    nodes, docs, sets, held = [], [], [], 0
        yield _node_batch(nodes, docs, sets)


def _node_batch(nodes: list, docs: list, sets: list) -> pa.RecordBatch:
    columns = [pa.array(nodes, pa.int64()), pa.array(docs, pa.int64()), pa.array(sets, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["node", "doc_id", "shingles"])


def node_links(ids: list[int], sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly the documents of a node that similar pairs connect.

    Every document is compared with all that are not yet connected to it, on
    the full sets. A connected document is not compared with its own group
    again, so a node of near copies gives one link per document, not per pair.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    owner, number = owner[shared], number[shared]
    # A document that shares too few shingles with all others together has no link.
    common = np.bincount(owner, minlength=len(sets))
    live = common * 100 >= sizes * min_percent
    keep = live[owner]
    owner, number = owner[keep], number[keep]
    by_doc = np.argsort(owner, kind="stable")
    owner, number = owner[by_doc], number[by_doc]
    ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    links, waiting = [], set(np.flatnonzero(live).tolist())
    mark = np.zeros(int(number.max()) + 1 if len(number) else 0, bool)
    while waiting:
        front = [waiting.pop()]
        while front and waiting:
            probe = front.pop()
            own = number[ends[probe] : ends[probe + 1]]
            mark[own] = True
            hits = np.bincount(owner[mark[number]], minlength=len(sets))
            mark[own] = False
            similar = hits * 100 >= min_percent * (sizes + sizes[probe] - hits)
            for other in np.flatnonzero(similar).tolist():
                if other in waiting:
                    waiting.discard(other)
                    front.append(other)
                    links.append((ids[probe], ids[other]))
            if front and len(waiting) * 2 < len(ends):  # look only at what is left from here on
                left = np.zeros(len(sets), bool)
                left[[*waiting, *front]] = True
                keep = left[owner]
                if keep.sum() * 2 < len(owner):
                    owner, number = owner[keep], number[keep]
                    ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    return links


def _compare_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each node; rows arrive sorted by node, so one node is held at a time."""
    current, members = None, {}

    def links() -> pa.RecordBatch:
        found = node_links(list(members), list(members.values())) if len(members) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    for batch in batches:
        for node, doc, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if node != current:
                if len(members) > 1:
                    yield links()
                current, members = node, {}
            members[doc] = np.frombuffer(shingles.as_py(), np.uint64)
    yield links()


def _bits_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[int], list[int], list[bytes]]]:
    """Each node with its documents' ids, set sizes, groups and bits; rows arrive sorted by node."""
    current, members = None, {}
    for batch in batches:
        for node, doc, *rest in zip(*(c.to_pylist() for c in batch.columns)):
            if node != current:
                if len(members) > 1:
                    yield current, list(members), *map(list, zip(*members.values()))
                current, members = node, {}
            members[doc] = rest
    if len(members) > 1:
        yield current, list(members), *map(list, zip(*members.values()))


def _pairs_batch(pairs: list[tuple[int, int]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in pairs], pa.int64()) for i in (0, 1)], names)


def _possible_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that connect all documents of a node between which links are possible, one per document at most."""
    found = []
    for _, ids, sizes, _, bits in _bits_by_node(batches):
        group = np.arange(len(ids))
        for one, others in possible_links(bits, sizes):
            for root, first in zip(*np.unique(group[others], return_index=True)):
                if root != group[one]:
                    found.append((ids[one], ids[others[first]]))
                    group[group == root] = group[one]
        if len(found) > 10_000:
            yield _pairs_batch(found, ["a", "b"])
            found = []
    yield _pairs_batch(found, ["a", "b"])


def _still_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each node that may be linked with one of another group there."""
    found = []
    for node, ids, sizes, groups, bits in _bits_by_node(batches):
        group, left = np.array(groups), np.zeros(len(ids), bool)
        for one, others in possible_links(bits, sizes):
            others = others[group[others] != group[one]]
            left[others] = True
            left[one] |= len(others) > 0
        found += [(ids[i], node) for i in np.flatnonzero(left)]
        if len(found) > 10_000:
            yield _pairs_batch(found, ["doc_id", "node"])
            found = []
    yield _pairs_batch(found, ["doc_id", "node"])


def _side_by_side(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents of ``nodes`` with size, group and bits of their sets, node by node."""
    rows = nodes.join(sets, "doc_id").select("node", "doc_id", "n_shingles", "component", "bits")
    return rows.repartition("node").sortWithinPartitions("node")


def _too_large() -> Column:
    return (F.col("docs") > NODE_DOCS) | (F.col("weight") > NODE_SHINGLES)


def _node_sizes(*more: Column) -> list[Column]:
    """Aggregates of a node's members; nodes that agree in all of ``SAME_NODE`` hold the same documents."""
    return [
        F.count(F.lit(1)).alias("docs"),
        F.sum("n_shingles").alias("weight"),
        F.sum(F.shiftright(F.xxhash64("doc_id"), 20)).alias("same"),
        F.min("doc_id").alias("first"),
        *more,
    ]


SAME_NODE = ("docs", "weight", "same", "first")


def _tree_members(sets: DataFrame, trees: int) -> DataFrame:
    """Each document in one node of every tree: that of its smallest shingle under the tree's hash function."""
    tokens = F.posexplode(F.slice("tokens", 1, trees)).alias("tree", "token")
    return sets.select("doc_id", "n_shingles", tokens).select("doc_id", "n_shingles", F.xxhash64("tree", "token").alias("node"))


def _nodes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which documents to compare in which node (``doc_id, node``), and the documents of nodes that are too large.

    A node of two or more documents is compared as it is when it is small. A
    larger one is cut into blocks, each with the same few pivots, which ties a
    crowd of near copies together without one task holding it. Pairs that this
    leaves open are for ``_crowd_nodes``. Nodes that hold the same documents are
    compared once.
    """
    members = stored(members, "members")
    sizes = members.groupBy("node").agg(*_node_sizes()).where("docs > 1")
    sizes = stored(sizes.groupBy(*SAME_NODE).agg(F.min("node").alias("node")), "nodes")
    small = members.join(sizes.where(~_too_large()).select("node"), "node").select("doc_id", "node")
    blocks = F.greatest(F.ceil(F.col("docs") / NODE_DOCS), F.ceil(F.col("weight") / NODE_SHINGLES)).cast("long")
    large = broadcast_if_small(sizes.where(_too_large()).select("node", blocks.alias("blocks")))
    crowd = stored(members.join(large, "node"), "crowd")
    dealt = crowd.select("doc_id", F.xxhash64("node", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("node"))
    pivots = (
        crowd.groupBy("node", "blocks", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PIVOTS)).alias("part"))
        .agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(2)).alias("h"), "doc_id")).alias("pivot"))
        .select(F.col("pivot.doc_id").alias("doc_id"), "node", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
        .select("doc_id", F.xxhash64("node", "block").alias("node"))
    )
    return small.union(dealt).union(pivots), crowd.select("doc_id", "n_shingles").distinct()


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task's texts fall on each counter."""
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            total += np.bincount(_counter(shingle_set(text.as_py())), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "shingles"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def rarest(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, so many that two linked sets always have one of them in common.

    ``counts`` holds how many shingles fell on each counter. Linked sets share
    at least ``MIN_PERCENT`` of either set. If all they share came after these
    first shingles in an order that is the same for all sets, too few would be
    left for that.
    """
    first = len(shingles) + 1 + (-len(shingles) * MIN_PERCENT // 100)
    return shingles[np.lexsort((shingles, counts[_counter(shingles)]))[:first]]


def _rare_members(counts: np.ndarray):
    """Each document once for every one of its rarest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, size, component in zip(*batch.columns):
                nodes = rarest(shingle_set(text.as_py()), counts).view(np.int64)
                same = [pa.array(np.full(len(nodes), x.as_py(), np.int64)) for x in (doc, size, component)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(nodes)], ["doc_id", "n_shingles", "component", "node"])

    return run


def _crowd_nodes(texts: DataFrame, crowd: DataFrame) -> DataFrame:
    """Nodes (``doc_id, node``) in which every linked pair of the ``crowd`` meets that is not in one group yet.

    Here a node is one of the rarest shingles of its documents (see ``rarest``),
    so what a crowd has in common no longer brings it together. A node whose
    documents are all in one group has nothing left to find. Of a node that is
    still too large, every two blocks are compared by themselves, except blocks
    of one and the same group.
    """
    held = texts.join(broadcast_if_small(crowd.select("doc_id", "n_shingles", "component"), SENT_IDS), "doc_id")
    held = held.select("doc_id", "text", "n_shingles", "component")
    found = held.select("text").mapInArrow(_count_shingles, "counter long, shingles long").groupBy("counter").agg(F.sum("shingles").alias("shingles")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["shingles"].to_numpy()
    members = stored(held.mapInArrow(_rare_members(counts), "doc_id long, n_shingles long, component long, node long"), "rare-members")
    sizes = members.groupBy("node").agg(*_node_sizes(F.min("component").alias("low"), F.max("component").alias("high")))
    sizes = stored(sizes.where("low <> high").groupBy(*SAME_NODE).agg(F.min("node").alias("node")), "rare-nodes")
    small = members.join(broadcast_if_small(sizes.where(~_too_large()).select("node")), "node").select("doc_id", "node")
    large = sizes.where(_too_large()).select("node")
    if large.isEmpty():
        return small
    # A group that fills blocks gets its own; the others of a node share some. Two blocks fit one node.
    rest = stored(members.join(broadcast_if_small(large), "node"), "rare-crowd")
    needed = F.ceil(F.greatest(F.sum("docs") * 2 / NODE_DOCS, F.sum("weight") * 2 / NODE_SHINGLES)).cast("long")
    per_group = rest.groupBy("node", "component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("weight"))
    fills = (F.col("docs") * 2 > NODE_DOCS) | (F.col("weight") * 2 > NODE_SHINGLES)
    owner = F.when(fills, F.col("component"))
    blocks = stored(per_group.groupBy("node", owner.alias("owner")).agg(needed.alias("blocks")), "blocks")
    own = blocks.where("owner is not null").select("node", F.col("owner").alias("component"), F.col("blocks").alias("own_blocks"))
    shared = blocks.where("owner is null").select("node", F.col("blocks").alias("shared_blocks"))
    number = F.pmod(F.xxhash64("doc_id"), F.coalesce("own_blocks", "shared_blocks"))
    placed = (
        rest.join(broadcast_if_small(own), ["node", "component"], "left")
        .join(broadcast_if_small(shared), "node", "left")
        .select("doc_id", "node", F.when(F.col("own_blocks").isNotNull(), F.col("component")).alias("owner"), number.alias("block"))
    )
    every = blocks.select("node", "owner", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    other = every.select("node", F.col("owner").alias("owner2"), F.col("block").alias("block2"))
    here, there = F.xxhash64(F.lit(1), "owner", "block"), F.xxhash64(F.lit(1), "owner2", "block2")
    pairs = placed.join(broadcast_if_small(other), "node").where("owner is null or owner2 is null or owner <> owner2")
    return small.union(pairs.select("doc_id", F.xxhash64("node", F.least(here, there), F.greatest(here, there)).alias("node")))


def _links(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links between the documents of each node, confirmed on their full sets."""
    wanted = stored(nodes.groupBy("doc_id").agg(F.collect_set("node").alias("nodes")), "wanted")
    found = (
        texts.join(broadcast_if_small(wanted, SENT_IDS), "doc_id")
        .mapInArrow(_sets_by_node, "node long, doc_id long, shingles binary")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_compare_nodes, "a long, b long")
    )
    return stored(found, "node-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recall: float = TARGET_RECALL) -> DataFrame:
    """One row per document with the group of near copies it belongs to.

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of at least 0.75; a group is everything that links
    connect. Documents with the same set are first merged into one. Independent
    chosen-path trees (see ``_tree_members``) then bring similar documents
    together, as many as a pair at exactly 0.75 needs to meet with probability
    ``recall``. Where a common passage brings too many together to compare them
    all, an exact search by rare shingles finds every pair that is left (see
    ``_crowd_nodes``). Every link is confirmed on the full sets.

    Sets are computed from whole texts where they are needed and never stored.
    Documents that meet are first compared by a few bits per shingle (see
    ``possible_links``), which misses no link; only those between which a link
    is possible send their full sets, once per group of such documents.

    A NULL text or one without words has an empty set and no links. Rows that
    share an id count as one document. A row with a NULL id is its own group,
    with a NULL ``component_id``. An empty table gives an empty result.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id of the group)
    and ``kept``, true for the row whose id that is.
    """
    trees = max(1, math.ceil(math.log(1 - recall) / math.log(1 - MIN_PERCENT / 100)))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = stored(
        texts.mapInArrow(_sketches(trees), "doc_id long, n_shingles long, digest binary, tokens array<long>, bits binary"), "sketches"
    )
    sets = stored(
        rows.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "tokens", "bits")), F.count(F.lit(1)).alias("copies")),
        "sets",
    )
    light = sets.select("doc_id", "n_shingles", "bits")
    met, crowd = _nodes(_tree_members(sets, trees))
    possible = _side_by_side(met, light.withColumn("component", F.col("doc_id"))).mapInArrow(_possible_groups, "a long, b long")
    possible = connected_components(possible).select(F.col("id").alias("doc_id"), F.col("component").alias("node"))
    nodes, more = _nodes(light.drop("bits").join(broadcast_if_small(possible, SENT_IDS), "doc_id"))
    links = _links(texts, nodes)
    groups = connected_components(links)
    crowd = light.join(crowd.union(more).select("doc_id").distinct(), "doc_id")
    crowd = crowd.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    crowd = stored(crowd, "crowd-groups")
    if not crowd.isEmpty():
        left = stored(_side_by_side(_crowd_nodes(texts, crowd), crowd).mapInArrow(_still_open, "doc_id long, node long"), "open")
        groups = connected_components(links.union(_links(texts, left)))
    merged = (
        sets.select("digest", "doc_id", "copies")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .where("copies > 1 or component is not null")
        .select("digest", F.coalesce("component", "doc_id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return rows.join(broadcast_if_small(merged), "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(base, "documents")))
