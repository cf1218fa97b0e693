"""Renamed columns: pairs of a removed and an added column with like names and the same type."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .schema_diff import TABLE_KEY, schema_history_changes

#: Least similarity of two names: the share of characters that stay.
LEAST_SIMILARITY = 0.4
Pairs = Mapping[tuple[str, str], Fraction]


def greatest_total(pairs: Pairs) -> Fraction:
    """Greatest sum of similarities when every name joins one pair at most.

    Names are paired one more at a time; each time the pairs before may be changed along the path that gains most.
    """
    partner: dict[str, str] = {}  # new name to old name
    total = Fraction(0)
    while True:
        gain = {old: Fraction(0) for old, _ in pairs if old not in partner.values()}
        reached: dict[str, Fraction] = {}
        via: dict[str, str] = {}
        moved = True
        while moved:
            moved = False
            for (old, new), similarity in pairs.items():
                if old not in gain or partner.get(new) == old or gain[old] + similarity <= reached.get(new, -1):
                    continue
                reached[new], via[new], moved = gain[old] + similarity, old, True
                if new in partner:
                    gain[partner[new]] = reached[new] - pairs[partner[new], new]
        free = [new for new, gained in reached.items() if new not in partner and gained > 0]
        if not free:
            return total
        new = max(free, key=reached.__getitem__)
        total += reached[new]
        current = {old: name for name, old in partner.items()}
        while new is not None:
            partner[new] = via[new]
            new = current.get(via[new])


def best_pairs(pairs: Pairs) -> list[tuple[str, str]]:
    """The pairs with the greatest total; of equal choices the one that comes first in order."""
    chosen, left, total = [], dict(pairs), greatest_total(pairs)
    for old, new in sorted(pairs):
        if (old, new) in left:
            rest = {p: s for p, s in left.items() if p[0] != old and p[1] != new}
            if greatest_total(rest) + pairs[old, new] == total:
                chosen.append((old, new))
                left, total = rest, total - pairs[old, new]
    return chosen


def column_renames(snapshots: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per column that got another name between two consecutive captures of its table.

    Case and outer spaces don't count for similarity. One task pairs the names of one capture, so its size is that of a schema.
    """
    changes = schema_history_changes(snapshots)
    types = snapshots.select(*TABLE_KEY, "captured_at", "column_name", "data_type").distinct()
    pair = [*TABLE_KEY, "captured_at"]
    added = changes.where("change = 'added'").join(types, [*pair, "column_name"]).select(*pair, "data_type", F.col("column_name").alias("new_name"))
    earlier = types.withColumnRenamed("captured_at", "prev_captured_at")
    removed = changes.where("change = 'removed'").join(earlier, [*TABLE_KEY, "prev_captured_at", "column_name"])
    removed = removed.select(*pair, "data_type", F.col("column_name").alias("old_name"))
    plain = lambda c: F.lower(F.trim(F.col(c)))
    size = F.greatest(F.length(plain("old_name")), F.length(plain("new_name")))
    near = removed.join(added, [*pair, "data_type"]).withColumns({"edits": F.levenshtein(plain("old_name"), plain("new_name")), "size": F.greatest(size, F.lit(1))})
    near = near.withColumn("similarity", 1 - F.col("edits") / F.col("size")).where(F.col("similarity") >= least_similarity)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        names = list(zip(rows["old_name"], rows["new_name"]))
        chosen = set(best_pairs({p: 1 - Fraction(int(d), int(n)) for p, d, n in zip(names, rows["edits"], rows["size"])}))
        return rows[[p in chosen for p in names]].drop_duplicates(["old_name", "new_name"])

    columns = near.select(*pair, "old_name", "new_name", "similarity", "edits", "size")
    return columns.groupBy(*pair).applyInPandas(choose, columns.schema).drop("edits", "size")
