"""Exact duplicates by radix partitioning, most significant bytes first.

Texts start in a group per length. Each round cuts the next stretch of bytes off the
texts of a group and splits it by those bytes; a text alone in its group is
unique and leaves, a group whose texts have ended holds equal texts. Stretches
grow from round to round, so the number of rounds follows the logarithm of the
longest repeated text. Texts are compared byte by byte; no digest decides.

Nearly all texts that stand alone are told by a bitmap before a round's shuffle, so that only
texts in question are moved and stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.common import WHITE_SPACE, stored

#: Bytes compared in the first round, and how much longer each next stretch is.
FIRST_BYTES, GROWTH = 64, 16

#: Bits that mark the groups of several texts in a round: 16 MB, whatever the number of groups.
MARK_BITS = 2**27


def _maybe_shared(at: DataFrame, shared: DataFrame, key: list[str]) -> DataFrame:
    """``at`` with ``maybe``: false only for rows whose ``key`` is not in ``shared``."""
    slot = 1 + F.pmod(F.xxhash64(*key), F.lit(MARK_BITS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = shared.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    maybe = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return at.withColumn("bucket", bucket).join(F.broadcast(marks), "bucket", "left").withColumn("maybe", maybe).drop("bucket", "marks")


def _split(rows: DataFrame, width: int) -> DataFrame:
    """One round over ``rows`` (``uid, grp, rest``, other columns kept).

    Returns the rows with the new ``grp`` (null: alone), ``ended``, and the
    ``rest`` that is still to compare. A group is named after its smallest ``uid``.
    Counts are combined before the shuffle. A group with over a thousandth of the shared rows is
    dealt out over several tasks; fewer than 1000 groups can be that large.
    """
    at = rows.withColumns({
        "digit": F.substring("rest", 1, width), "ended": F.octet_length("rest") <= width, "rest": F.expr(f"substring(rest, {width + 1})")
    })
    key = ["grp", "digit", "ended"]
    shared = stored(at.groupBy(*key).agg(F.min("uid").alias("next"), F.count("*").alias("n")).where("n > 1"))
    share = max((shared.agg(F.sum("n")).first()[0] or 0) // 1000, 1)
    tasks = 1 + F.floor(F.col("n") / share)
    large = F.broadcast(shared.where(tasks > 1).select(*key, tasks.alias("tasks")))
    # Rows that are surely alone go on without their text, each under a key of its own.
    maybe = F.col("maybe")
    lean = _maybe_shared(at, shared, key).withColumns({
        "grp": F.when(maybe, F.col("grp")).otherwise(-1 - F.col("uid")), "digit": F.when(maybe, F.col("digit")).otherwise(F.lit(b"")),
        "rest": F.when(maybe, F.col("rest")),
    }).drop("maybe")
    dealt = lean.join(large, key, "left").withColumn("task", F.pmod("uid", F.coalesce("tasks", F.lit(1)))).drop("tasks")
    named = shared.select(*key, "next", F.explode(F.sequence(F.lit(0).cast("bigint"), tasks - 1)).alias("task"))
    split = dealt.join(named, [*key, "task"], "left").drop("digit", "grp", "task").withColumnRenamed("next", "grp")
    return stored(split.withColumn("rest", F.when(F.col("grp").isNotNull() & ~F.col("ended"), F.col("rest"))))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal if they are identical without ASCII white space; null counts as
    empty, and empty texts are equal to each other. Of equal texts the row stays whose
    original has the most characters, then the one with the smallest id (null ids last);
    of rows that are equal in that too, exactly one has ``kept``. ``text_sha256`` is the
    digest of the text without white space, for use elsewhere. An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = F.regexp_replace(text, f"{WHITE_SPACE}+", "")
    rows = docs.select(F.col(id_column).alias("id"), F.length(text).alias("n_chars"), bare.cast("binary").alias("rest"))
    length = F.octet_length("rest").cast("bigint")
    rows = rows.withColumns({"uid": F.monotonically_increasing_id(), "grp": length, "sha": F.sha2("rest", 256)})

    width = FIRST_BYTES
    first = part = _split(rows, width)
    equal = first.where("grp is not null and ended").select("uid", "grp")
    while not (left := part.where("rest is not null").select("uid", "grp", "rest")).isEmpty():
        width *= GROWTH
        part = _split(left, width)
        equal = equal.union(part.where("grp is not null and ended").select("uid", "grp"))

    # Texts that stand alone get a group of their own, so that they don't meet under one null key.
    own = F.coalesce("grp", -1 - F.col("uid"))
    slim = first.select("uid", "id", "n_chars", "sha").join(equal, "uid", "left").withColumn("grp", own)
    rank = F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("no_id"), "id", "uid")
    best = slim.where("grp >= 0").groupBy("grp").agg(F.min(rank).alias("best"), F.count("*").alias("n"))
    best = stored(best)  # else the join would reuse its partitions, and a large group couldn't be split
    alone = F.col("grp") < 0
    return slim.join(best, "grp", "left").select(
        "id",
        F.when(alone, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("best.uid") == F.col("uid"))).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
