"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

The rows of each group are the leaves of a tree, and the group trees' roots are the
leaves of a tree above them. Nodes are labelled by intervals: a node covers the leaf ranks
``first`` to ``last``. A node is an ancestor of a leaf if its interval holds the leaf's
rank, and the leaf's side of the node less the node's interval is the sibling there. Levels are dealt
into bands of ``BAND``, so a node meets only the few ancestors in its own band; what the
top of a band needs from higher bands is handed down once for all that lie under it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.common import numbered, stored

#: Levels per band; a band's subtree has at most ``2 ** BAND`` leaves.
BAND = 6
_NODE = pa.struct([("first", pa.int64()), ("middle", pa.int64()), ("last", pa.int64()), ("left", pa.string()), ("right", pa.string())])


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as byte count, colon and text, or ``-`` if null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def inner_nodes(leaves: list[str], start: int, levels: int) -> tuple[str, list[tuple]]:
    """Root of a subtree of ``levels`` levels, and its nodes from the bottom up.

    A node is ``(first, middle, last, left, right)``: the ranks that it covers, the last rank under its left
    child, and its children's digests (no right one for the odd node at the end).
    """
    nodes, now, width = [], leaves, 1
    for _ in range(levels):
        above = []
        for i in range(0, len(now), 2):
            left, right = now[i], now[i + 1] if i + 1 < len(now) else None
            first = start + i * width
            nodes.append((first, first + width - 1, first + 2 * width - 1, left, right))
            above.append(sha256((left + (right or "")).encode()).hexdigest())
        now, width = above, 2 * width
    return now[0], nodes


def _band(members: DataFrame) -> DataFrame:
    """``(tree, bucket, digest, nodes)``: the subtrees of one band over ``(tree, place, digest, size)``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots, nodes = [], []
            for bucket, size, leaves in zip(*(c.to_pylist() for c in batch.columns[1:4]), strict=True):
                levels = min(BAND, (size - 1).bit_length())
                root, found = inner_nodes([m["digest"] for m in leaves], bucket << BAND, levels)
                roots.append(root)
                nodes.append([dict(zip(_NODE.names, n, strict=True)) for n in found])
            arrays = [batch.column(0), batch.column(1), batch.column(2), pa.array(roots, pa.string()), pa.array(nodes, pa.list_(_NODE))]
            yield pa.RecordBatch.from_arrays(arrays, ["tree", "bucket", "size", "digest", "nodes"])

    grouped = members.groupBy("tree", F.shiftright("place", BAND).alias("bucket")).agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("leaves")
    )
    node = "struct<first: bigint, middle: bigint, last: bigint, left: string, right: string>"
    return stored(grouped.mapInArrow(build, f"tree string, bucket bigint, size bigint, digest string, nodes array<{node}>"))


def grown(leaves: DataFrame) -> list[DataFrame]:
    """The bands over ``(tree, place, digest, size)`` from the bottom up; the last has one row per tree, with its root as ``digest``.

    ``place`` counts a tree's leaves from 0 and ``size`` is their number.
    """
    bands = [_band(leaves)]
    while not bands[-1].where(F.col("size") > 1 << BAND).isEmpty():
        size = F.shiftright(F.col("size") + ((1 << BAND) - 1), BAND).alias("size")
        bands.append(_band(bands[-1].select("tree", F.col("bucket").alias("place"), "digest", size)))
    return bands


def with_paths(leaves: DataFrame, bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add ``path`` to ``(tree, place, ...)``, and what else ``above`` has.

    ``above`` has ``(tree, path, ...)`` with the path above each tree's root. A path lists ``(left, right)`` for each level from
    the bottom up: the sibling's digest on its side, or neither if the node has none.
    """
    holds = lambda n: F.col("place").between(n["first"], n["last"])
    on_left = lambda n: F.col("place") <= n["middle"]
    sibling = lambda n: F.struct(F.when(~on_left(n), n["left"]).alias("left"), F.when(on_left(n), n["right"]).alias("right"))
    passed = above.drop("tree").columns
    known = above.withColumn("bucket", F.lit(0).cast("bigint"))
    for level in range(len(bands) - 1, -1, -1):
        tops = bands[level].select("tree", "bucket", "nodes").join(known, ["tree", "bucket"])
        rows = bands[level - 1].select("tree", F.col("bucket").alias("place")) if level else leaves
        met = rows.withColumn("bucket", F.shiftright("place", BAND)).join(tops, ["tree", "bucket"])
        found = met.withColumn("path", F.concat(F.transform(F.filter("nodes", holds), sibling), "path")).drop("bucket", "nodes")
        known = stored(found.withColumnRenamed("place", "bucket").select("tree", "bucket", *passed)) if level else found
    return known


def folded(digest: Column, path: Column) -> Column:
    """Root that a leaf's digest and its path lead to."""
    side = lambda text: F.coalesce(text, F.lit(""))
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(side(s["left"]), d, side(s["right"])), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings' digests along a path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.coalesce(s["left"], s["right"])), ""), 256)


def merkle_manifest(rows: DataFrame) -> DataFrame:
    """Trees over ``(id, grp, digest, ...)``: adds ``subroot``, ``root`` and ``path`` to every row.

    Leaves of a group stand in the order of ``id`` (null first, then by digest), groups in
    the byte order of their name (null first); each two neighbours get a parent, an odd one at the end gets
    one of its own, until one node is left. A lone leaf is its own root. ``path`` leads from the
    leaf by way of ``subroot`` to ``root``. Repeated rows are leaves of their own; an empty table gives an empty result.
    """
    name = F.coalesce(F.concat(F.lit("="), "grp"), F.lit(""))
    leaves = numbered(rows.withColumn("tree", name), ["tree"], [F.asc("id"), F.asc("digest")], "place")
    bands = grown(leaves)
    groups = bands[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "digest")
    groups = numbered(groups, ["tree"], [F.asc("name")], "place")
    group_bands = grown(groups)
    nothing = F.array().cast("array<struct<left: string, right: string>>").alias("path")
    above = with_paths(groups, group_bands, group_bands[-1].select("tree", F.col("digest").alias("root"), nothing))
    above = stored(above.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path"))
    return with_paths(leaves, bands, above).drop("tree", "place", "size")
