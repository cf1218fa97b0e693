"""Mix sources to target weights that change while training goes on.

Every source has a weight schedule over training progress from 0 to 1. Its
integral sets how many words the source supplies in all; its shape sets when.
The words of a source stand in a random but repeatable order, and the word at
offset ``c`` is due when the source's cumulative demand reaches ``c``: the
inverse of the integrated schedule gives the training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesentry.llm.common import stored

#: Mean number of documents per slice within which running sums are taken.
SLICE_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: words to take from each row of ``(source, source_size, weights)``.

    Targets share ``share`` times all words in proportion to the mean weight, and none
    exceeds ``most`` times the source's size: what a full source can't supply is shared
    anew among the others. The loop looks for the common level (words per unit of
    weight); only sums come back from it.
    """
    mean = mean_weight(F.col("weights"))
    room = most * F.col("source_size")
    total = share * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = room < level * mean
        spent, open_weight = sources.agg(
            F.sum(F.when(full, room).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(mean))
        ).first()
        new = (total - spent) / open_weight if open_weight else float("inf")
        if new <= level * (1 + 1e-12) or not open_weight:
            break
        level = new
    return sources.withColumn("target", F.least(room, mean * F.lit(level)))


def mean_weight(weights: Column) -> Column:
    """Integral over progress 0 to 1 of the line through ``weights``, spaced evenly."""
    ends = (F.element_at(weights, 1) + F.element_at(weights, -1)) / 2
    total = F.aggregate(weights, F.lit(0.0), lambda s, w: s + w)
    return F.when(F.size(weights) > 1, (total - ends) / (F.size(weights) - 1)).otherwise(total)


def progress_at(weights: Column, part: Column) -> Column:
    """Progress at which the integral of ``weights`` has reached ``part`` of its whole."""
    steps = F.size(weights) - 1
    area = lambda a, b: (a + b) / 2
    wanted = part * mean_weight(weights) * steps
    start = F.struct(F.lit(0.0).alias("before"), F.lit(None).cast("double").alias("at"))

    def step(state: Column, i: Column) -> Column:
        a, b = F.element_at(weights, i), F.element_at(weights, i + 1)
        need = wanted - state["before"]
        root = F.sqrt(F.greatest(a * a + 2 * (b - a) * need, F.lit(0.0)))
        inside = F.when(a + root > 0, 2 * need / (a + root)).otherwise(0.0)
        here = state["at"].isNull() & (need <= area(a, b))
        return F.struct(
            (state["before"] + area(a, b)).alias("before"),
            F.when(here, i - 1 + F.least(inside, F.lit(1.0))).otherwise(state["at"]).cast("double").alias("at"),
        )

    found = F.aggregate(F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), start, step)["at"]
    return F.when(steps > 0, F.coalesce(found, steps.cast("double")) / steps).otherwise(part)


def training_plan(sizes: DataFrame, schedules: DataFrame, share: float = 1.5, most: float = 2.0, order_column: str = "id") -> DataFrame:
    """When and how much of each document to train on.

    ``sizes`` has ``(id, source, size)``, ``schedules`` has ``(source, weights)`` with one
    array of weights per source, spaced evenly over the training. Returns per row of
    ``sizes``: ``id, source, size, source_size, target, taken, passes``; ``passes`` lists
    ``(pass, position, words)`` in order, and ``taken`` sums its words.

    Passes run through a source in the same order until its target is met; the document
    at that point gives only the words still wanted, so that the words taken from a
    source add up to its target. Null is a source like any other; empty documents and
    sources without a schedule take nothing; repeated rows each count. The order comes
    from a hash of ``order_column``, so reruns agree.
    """
    order = F.xxhash64(order_column, F.lit("training order"))
    base = stored(sizes.select("id", "source", "size", order.alias("place")))
    totals = base.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    mine = F.col("t.source").eqNullSafe(F.col("s.source"))
    sources = totals.alias("t").join(schedules.alias("s"), mine, "left").select(
        "t.*", F.coalesce("s.weights", F.array(F.lit(0.0))).alias("weights")
    )
    sources = source_targets(stored(sources), share, most)
    slices = F.ceil(F.col("rows") / SLICE_ROWS)
    of = base.alias("d").join(sources.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "source_size", "target", "weights", F.pmod("place", slices).alias("slice")
    )
    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = of.groupBy("source", "slice").agg(F.sum("size").alias("n"))
    starts = starts.select("source", "slice", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "slice").orderBy("place", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = of.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("p.source").eqNullSafe(F.col("b.source")) & (F.col("p.slice") == F.col("b.slice"))
    placed = placed.alias("p").join(starts.alias("b"), same).select("p.*", (F.col("inside") + F.col("start")).alias("offset"))

    goal = F.round("target").cast("bigint")

    def one_pass(k: Column) -> Column:
        at = F.col("offset") + k * F.col("source_size")
        return F.struct(
            k.alias("pass"),
            progress_at(F.col("weights"), at / F.greatest(goal, F.lit(1))).alias("position"),
            F.greatest(F.least(F.col("size"), goal - at), F.lit(0)).alias("words"),
        )

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max(int(-(-most // 1)) - 1, 0))), one_pass), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("bigint"), lambda s, p: s + p["words"])
    return placed.withColumn("passes", passes).select(
        "id", "source", "size", "source_size", "target", taken.alias("taken"), "passes"
    )


def training_order(plan: DataFrame, texts: DataFrame) -> DataFrame:
    """``(id, source, pass, position, words, text)``, one row per document and pass, sorted by position.

    ``texts`` has ``(id, text)`` with unique ids, none null; a text is whole even where only some of its words are wanted.
    """
    rows = plan.select("id", "source", F.explode("passes").alias("one")).select("id", "source", "one.*")
    rows = rows.join(texts, "id", "left").select("id", "source", "pass", "position", "words", "text")
    return rows.repartitionByRange("position", "id").sortWithinPartitions("position", "id", "pass")
