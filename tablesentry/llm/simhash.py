"""Near-duplicate groups by SimHash fingerprints within a small Hamming distance.

The search uses the generalised pigeonhole principle. The 64 bits are dealt
into parts; part ``i`` gets a threshold ``t_i``, and the sum of ``t_i + 1`` is
the wanted distance plus one, so two fingerprints within that distance differ
in at most ``t_i`` bits of some part ``i``. Every fingerprint is filed under its own
bits of each part and looks up all values within ``t_i`` of them; what it finds
is verified on all 64 bits. Bits that go together share a part, and a dynamic
programme picks the thresholds (and the number of parts) with the least
estimated work. That choice changes only the cost: no link is ever missed.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from math import comb, exp, lgamma

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesentry.llm.common import map_batches, stored
from tablesentry.llm.components import components

BITS = 64
#: Row of a byte value: its eight bits, highest first.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no words.

    Words are what ASCII white space separates, with A-Z in lower case. A bit
    is set if it is set in more than half of the shingles' hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    span = min(shingle, len(words))
    starts = [0, *(gaps[: len(words) - span] + 1).tolist()]
    ends = [*gaps[span - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], seed) for i, j in zip(starts, ends, strict=True)])
    by_byte = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    set_in = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int.from_bytes(np.packbits(2 * set_in > len(by_byte)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a signed 64-bit number."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def of(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [fingerprint(x.as_py(), shingle) for x in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    return map_batches(rows, of, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and the mean product of every two bits taken as -1 and 1.

    The last row and column hold the means of the single bits. Each batch adds one
    matrix of fixed size, and the sums have that size too.
    """
    side = BITS + 1

    def sums(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
        signs = np.ones((len(raw), side))
        signs[:, :BITS] = 2.0 * np.unpackbits(raw, axis=1) - 1
        return pa.RecordBatch.from_arrays(
            [pa.array(range(side * side), pa.int32()), pa.array((signs.T @ signs).ravel())], ["cell", "total"]
        )

    cells = map_batches(prints.select("fingerprint"), sums, "cell int, total double")
    found = {r.cell: r.total for r in cells.groupBy("cell").agg(F.sum("total").alias("total")).collect()}
    total = np.array([found.get(k, 0.0) for k in range(side * side)]).reshape(side, side)
    count = int(total[BITS, BITS])
    return count, total / max(count, 1)


def _within(part: list[int], moments: np.ndarray, most: int) -> list[float]:
    """Estimated share of random pairs that differ in at most 0, 1, ... ``most`` bits of ``part``.

    The number of differing bits gets a beta-binomial distribution with its true mean and
    variance; correlated bits raise the variance and so the share of near pairs.
    """
    n, lone = len(part), moments[part, BITS]
    mean = float(np.sum(1 - lone**2)) / 2
    if mean <= 0:
        return [1.0] * (most + 1)
    variance = float(np.sum(moments[np.ix_(part, part)] ** 2 - np.outer(lone, lone) ** 2)) / 4
    p = min(mean / n, 1 - 1e-9)
    excess = (variance / (n * p * (1 - p)) - 1) / max(n - 1, 1)
    excess = min(max(excess, 1e-6), 0.999)
    a, b = p * (1 / excess - 1), (1 - p) * (1 / excess - 1)
    beta = lambda x, y: lgamma(x) + lgamma(y) - lgamma(x + y)
    chances = [comb(n, k) * exp(beta(k + a, n - k + b) - beta(a, b)) for k in range(min(most, n) + 1)]
    return [min(1.0, sum(chances[: k + 1])) for k in range(most + 1)]


def _grouped(moments: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` parts of like size; each part takes the bits that go most with its own."""
    together, left, out = np.abs(moments[:BITS, :BITS]), set(range(BITS)), []
    for k in range(parts):
        part = [min(left)]
        left.remove(part[0])
        while len(part) < (len(left) + len(part)) / (parts - k):
            best = max(sorted(left), key=lambda bit: together[bit, part].sum())
            part.append(best)
            left.remove(best)
        out.append(sorted(part))
    return out


def plan_parts(count: int, moments: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts to search, each with its bits and its threshold, at the least estimated work.

    Work is the number of look-ups plus the number of pairs that they find. A part may
    be left out (threshold -1) if the others take up the whole distance.
    """
    best_cost, best, count = float("inf"), [], max(count, 1)
    for parts in range(1, distance + 2):
        table: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in _grouped(moments, parts):
            near = _within(part, moments, distance)
            cost = [0.0]
            for t in range(distance + 1):
                cost.append(count * sum(comb(len(part), k) for k in range(t + 1)) + count**2 / 2 * near[t])
            new: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (so_far, chosen) in table.items():
                for take in range(distance + 2 - used):
                    total = so_far + cost[take]
                    if used + take not in new or total < new[used + take][0]:
                        new[used + take] = (total, [*chosen, (part, take - 1)] if take else chosen)
            table = new
        if table[distance + 1][0] < best_cost:
            best_cost, best = table[distance + 1]
    return best


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    """Number with these bits set (0 is the highest), as a signed 64-bit one."""
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _neighbour(part: int, key: Column) -> Callable[[Column], Column]:
    return lambda flip: F.struct(F.lit(part).alias("part"), key.bitwiseXOR(flip).alias("key"))


def links(classes: DataFrame, plan: list[tuple[list[int], int]], distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``first_id`` whose fingerprints differ in at most ``distance`` bits.

    ``classes`` has one row per distinct ``fingerprint``. A pair may come more than once.
    """
    longs = lambda values: F.array(*(F.lit(v).cast("bigint") for v in values))
    own, near = [], []
    for k, (part, threshold) in enumerate(plan):
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(part)))
        flips = longs([_signed(c) for t in range(threshold + 1) for c in combinations(part, t)])
        own.append(F.struct(F.lit(k).alias("part"), key.alias("key")))
        near.append(F.transform(flips, _neighbour(k, key)))
    rows = lambda at: classes.select("*", F.explode(at).alias("at")).select("fingerprint", "first_id", "at.*")
    x, y = rows(F.array(*own)).alias("x"), rows(F.concat(*near)).alias("y")
    apart = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint")))
    found = x.join(
        y,
        (F.col("x.part") == F.col("y.part"))
        & (F.col("x.key") == F.col("y.key"))
        & (F.col("x.fingerprint") < F.col("y.fingerprint"))
        & (apart <= distance),
    )
    return found.select(F.col("x.first_id").alias("a"), F.col("y.first_id").alias("b"))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id that links lead to, the row's own included.
    Equal fingerprints count as one class in the search, so copies never meet in
    pairs. Null and empty texts have fingerprint 0 and are linked like any other;
    repeated rows each get a row; a row without an id links others all the same
    (``component_id`` is null if nobody in its group has an id). An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_column, text_column, shingle))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    plan = plan_parts(*bit_moments(classes), distance)
    reached = components(links(classes.select("fingerprint", F.col("fingerprint").alias("first_id")), plan, distance))
    of_class = classes.join(reached, classes.fingerprint == reached.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = of_class.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = stored(of_class.join(least, "component").select("fingerprint", "component_id"))
    return prints.join(of_class, "fingerprint").select("id", "fingerprint", "component_id")
