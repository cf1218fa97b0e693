"""Merkle manifests against a plain tree over small made-up tables."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablesentry.llm.manifest import folded, merkle_manifest, row_digest, siblings_digest


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _tree(leaves):
    """Root, and each leaf's siblings from the bottom up."""
    level, at, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, place in enumerate(at):
            if (place ^ 1) < len(level):
                paths[leaf].append(level[place ^ 1])
        level = [_digest("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
        at = [place // 2 for place in at]
    return level[0], paths


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 2, None: 67, "é": 1, "b": 130, "": 5}, {"one": 4200}])
def test_manifest_is_the_plain_tree(spark, sizes):
    rows = [(i if i else None, g, _digest(f"{g}{i}"), "clash") for g, n in sizes.items() for i in range(n)]
    found = merkle_manifest(spark.createDataFrame(rows, "id long, grp string, digest string, level string"))
    found = found.withColumns({"proof": siblings_digest(F.col("path")), "back": folded(F.col("digest"), F.col("path"))})
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([_digest(f"{g}{i}") for i in range(sizes[g])]) for g in groups}
    root, upper = _tree([trees[g][0] for g in groups])
    wanted = {}
    for g, above in zip(groups, upper, strict=True):
        for i, path in enumerate(trees[g][1]):
            wanted[g, i or None] = trees[g][0], root, _digest("".join(path + above)), root
    assert {(r.grp, r.id): (r.subroot, r.root, r.proof, r.back) for r in found.collect()} == wanted


def test_changes_and_repeats_show(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id long, text string")
    leaves = rows.select("id", F.lit("g").alias("grp"), row_digest([F.col("id"), F.col("text")]).alias("digest"))
    assert [r.digest for r in leaves.collect()] == [_digest("1:11:x"), _digest("1:11:x"), _digest("1:2-")]
    found = merkle_manifest(leaves).withColumn("bad", folded(F.sha2(F.lit("other"), 256), F.col("path")))
    assert found.where("bad <> root").count() == 3
    assert merkle_manifest(leaves.limit(0)).count() == 0
