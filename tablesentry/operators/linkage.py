"""Accounts that probably belong to one person, despite misspelt names.

Names that differ by one character are found by equal keys only, never by comparing pairs: two names with one
character replaced are equal once that character's place is left out of both, and a name with a character too many equals the other one
without it. All rows of a key are linked to its smallest account, so a key that many accounts share adds one link per account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(rows: DataFrame, *key: str) -> DataFrame:
    """``(a, b)``: each ``id`` and the smallest one with the same key."""
    least = rows.groupBy(*key).agg(F.min("id").alias("b"))
    return rows.join(least, list(key)).where("id <> b").select(F.col("id").alias("a"), "b")


def linked_groups(links: DataFrame) -> DataFrame:
    """``(id, group_id)`` of every id with a link ``(a, b)`` to another: the smallest id that a chain of links reaches.

    Each round takes the smallest group among an id's neighbours, then that group's own group, so long chains shorten
    quickly. Rounds are stored, and end when nothing moves.
    """
    links = links.where("a <> b")
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    groups = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("g")).checkpoint()
    while True:
        near = both.join(groups.select(F.col("a").alias("b"), "g"), "b").select("a", "g")
        least = near.union(groups).groupBy("a").agg(F.min("g").alias("g"))
        onward = least.select(F.col("a").alias("g"), F.col("g").alias("next"))
        moved = least.join(onward, "g").select("a", F.col("next").alias("g")).checkpoint()
        if moved.join(groups, ["a", "g"], "left_anti").isEmpty():
            return groups.select(F.col("a").alias("id"), F.col("g").alias("group_id"))
        groups = moved


def duplicate_accounts(accounts: DataFrame, id_col: str, email: str, name: str, region: str) -> DataFrame:
    """``(id_col, group_id, group_size)`` of every account that matches another, directly or through others.

    Accounts match by equal emails, or by names of one region that differ in one character at most. Case and outer
    spaces don't count; missing and empty values match nothing.
    """
    clean = lambda c: F.nullif(F.lower(F.trim(F.col(c))), F.lit(""))
    rows = accounts.select(F.col(id_col).alias("id"), clean(email).alias("email"), clean(name).alias("name"), F.col(region).alias("region"))
    named = rows.where("name is not null and region is not null").select("id", "region", "name")
    # One account speaks for all with the same name.
    names = named.groupBy("region", "name").agg(F.min("id").alias("id")).checkpoint()
    place = F.posexplode(F.expr("transform(sequence(1, length(name)), i -> concat(left(name, i - 1), substring(name, i + 1)))"))
    shorter = names.select("id", "region", place.alias("place", "rest"))
    longer_by_one = shorter.join(names.select("region", F.col("name").alias("rest"), F.col("id").alias("b")), ["region", "rest"])
    links = [
        _to_smallest(rows.where("email is not null").select("id", "email"), "email"),
        _to_smallest(named, "region", "name"),
        _to_smallest(shorter, "region", "place", "rest"),
        longer_by_one.select(F.col("id").alias("a"), "b"),
    ]
    groups = linked_groups(reduce(DataFrame.union, links))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias(id_col), "group_id", "group_size")
