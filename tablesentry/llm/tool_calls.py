"""Link the tool calls of chats with their results and write them in a standard form.

Calls and results are joined by identifier. A call may use the result of another one by
an argument of the form ``{"$result": "<call id>"}``; calls are put in an order in which
every result exists before it is used.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesentry.functions.joins import bounded_broadcast
from tablesentry.llm.common import stored

#: Uses of other calls that one conversation may have to be put in order within one task.
TASK_USES = 100_000
_KINDS = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: object) -> str:
    """JSON text of a value with sorted keys, no spare white space, and whole numbers without a fraction."""

    def plain(x: object) -> object:
        if isinstance(x, float):
            if not math.isfinite(x):
                raise ValueError("JSON has no such number")
            return int(x) if x.is_integer() and abs(x) < 2**53 else x
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        return [plain(v) for v in x] if isinstance(x, list) else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def violations(value: object, schema: dict, path: str = "") -> Iterator[str]:
    """What is wrong with a value by a JSON schema: type, enum, bounds, required and unknown members."""
    if isinstance(value, dict) and set(value) == {"$result"}:
        return
    kind = schema.get("type")
    if kind == "integer" and isinstance(value, float) and value.is_integer():
        value = int(value)
    if kind in _KINDS and (not isinstance(value, _KINDS[kind]) or (isinstance(value, bool) and kind in ("number", "integer"))):
        yield f"{path or 'arguments'}: not of type {kind}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{path}: not an allowed value"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            yield f"{path}: out of range"
    if isinstance(value, list):
        for i, item in enumerate(value):
            yield from violations(item, schema.get("items", {}), f"{path}[{i}]")
    if isinstance(value, dict):
        members = schema.get("properties", {})
        yield from (f"{path}.{k}: missing".lstrip(".") for k in schema.get("required", []) if k not in value)
        for k, v in value.items():
            name = f"{path}.{k}".lstrip(".")
            if k in members:
                yield from violations(v, members[k], name)
            elif schema.get("additionalProperties") is False:
                yield f"{name}: unknown"


def references(value: object) -> set[str]:
    """Ids of the calls whose results a value uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return {str(value["$result"])}
        return set().union(*map(references, value.values()))
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for conv, call, arguments, schema in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "call_id", "arguments", "schema")), strict=True):
            try:
                value = json.loads(arguments or "{}")
                text, uses = canonical(value), sorted(references(value))
                text.encode()  # half of a surrogate pair is no text
                errors = ["unknown tool"] if schema is None else list(violations(value, json.loads(schema)))
            except (ValueError, RecursionError):
                text, uses, errors = None, [], ["arguments: not valid JSON"]
            out.append((conv, call, text, uses, errors))
        if out:
            conv, call, text, uses, errors = zip(*out, strict=True)
            lists = pa.list_(pa.string())
            arrays = [pa.array(conv, batch.column(0).type), pa.array(call, pa.string()), batch.column("turn"), batch.column("name")]
            arrays += [pa.array(text, pa.string()), pa.array(uses, lists), pa.array(errors, lists)]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "call_id", "turn", "name", "arguments", "uses", "errors"])


def steps_of(uses: list[tuple[str, str]]) -> dict[str, int]:
    """Step of every call that uses others, from ``(call, used)`` pairs; calls in a circle or behind one are left out."""
    users, waiting = defaultdict(list), Counter()
    for call, used in uses:
        users[used].append(call)
        waiting[call] += 1
    steps = {used: 1 for used in users if used not in waiting}
    ready = list(steps)
    for used in ready:  # grows while it is read
        for call in users[used]:
            steps[call] = max(steps.get(call, 0), steps[used] + 1)
            waiting[call] -= 1
            if not waiting[call]:
                ready.append(call)
    return {call: steps[call] for call in ready if call in waiting}


def _steps_by_round(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """Steps of the calls in ``needs``; each round places those whose used calls are all placed."""
    placed = calls.select("conv_id", "call_id").join(needs.select("conv_id").distinct(), "conv_id", "left_semi")
    placed = stored(placed.join(needs, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(1)))
    found = placed.where("false")
    while not needs.isEmpty():
        steps = placed.select("conv_id", F.col("call_id").alias("used"), "step")
        by_call = needs.join(steps, ["conv_id", "used"], "left").groupBy("conv_id", "call_id")
        state = by_call.agg(F.max("step").alias("step"), F.every(F.col("step").isNotNull()).alias("ready"))
        ready = stored(state.where("ready").select("conv_id", "call_id", (F.col("step") + 1).alias("step")))
        if ready.isEmpty():
            break
        needs = stored(needs.join(ready, ["conv_id", "call_id"], "left_anti"))
        placed, found = placed.union(ready), found.union(ready)
    return found


def call_steps(calls: DataFrame, task_uses: int = TASK_USES) -> DataFrame:
    """``(conv_id, call_id, step)``: 1 for calls that use no other, else one more than the latest call used.

    ``calls`` has ``(conv_id, call_id, uses)``. A conversation is put in order at once; only those with over
    ``task_uses`` uses take rounds over the whole table, as many as their longest chain has links. Ids that no call has
    don't count; calls in a circle, or behind one, get no row.
    """
    needs = calls.select("conv_id", "call_id", F.explode("uses").alias("used"))
    there = calls.select("conv_id", F.col("call_id").alias("used"))
    needs = stored(needs.join(there, ["conv_id", "used"]).distinct())
    first = calls.select("conv_id", "call_id").join(needs, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(1))
    large = stored(needs.groupBy("conv_id").count().where(F.col("count") > task_uses).select("conv_id"))
    held = bounded_broadcast(large, large.count())

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [steps_of([(u["call_id"], u["used"]) for u in uses]) for uses in batch.column(1).to_pylist()]
            conv = batch.column(0).take(pa.array([i for i, steps in enumerate(found) for _ in steps], pa.int64()))
            call, step = pa.array([c for steps in found for c in steps], pa.string()), pa.array([n for steps in found for n in steps.values()], pa.int32())
            yield pa.RecordBatch.from_arrays([conv, call, step], ["conv_id", "call_id", "step"])

    uses = needs.join(held, "conv_id", "left_anti").groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "used")).alias("uses"))
    kind = calls.schema["conv_id"].dataType.simpleString()
    placed = first.union(uses.mapInArrow(order, f"conv_id {kind}, call_id string, step int"))
    return placed if large.isEmpty() else placed.union(_steps_by_round(calls, stored(needs.join(held, "conv_id", "left_semi"))))


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``conv_id, call_id, step, name, arguments, errors, status, message``.

    ``calls`` has ``(conv_id, call_id, turn, name, arguments)``, ``results`` has ``(conv_id, call_id,
    turn, content)`` and ``tools`` has ``(name, schema)``; arguments and schemas are JSON text. Of
    repeated calls or results with one id the earliest counts. ``status`` is ``ok``, ``invalid`` (see
    ``errors``), ``unanswered`` or ``circular`` (null ``step``). ``message`` is canonical JSON of the call with
    its result. Calls without an id can't be linked; each is a row of its own and unanswered; results of unknown
    calls are left out; null arguments count as none.
    """
    key = ["conv_id", "call_id"]
    earliest = lambda df, *columns: df.groupBy(*key).agg(F.min(F.struct("turn", *columns)).alias("first")).select(*key, "first.*")
    has_ids = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.select(*key, "turn", "name", "arguments")
    calls = earliest(calls.where(has_ids), "name", "arguments").union(calls.where(~has_ids))
    schemas = tools.where("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))
    checked = calls.join(schemas, "name", "left").select(*key, "turn", "name", "arguments", "schema")
    kind, turn = (calls.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    lists = "uses array<string>, errors array<string>"
    checked = stored(checked.mapInArrow(_checked, f"conv_id {kind}, call_id string, turn {turn}, name string, arguments string, {lists}"))
    answers = earliest(results.select(*key, "turn", "content"), "content").select(*key, "content", F.lit(True).alias("answered"))

    linkable = checked.where(has_ids)
    rows = linkable.join(answers, key, "left").join(call_steps(linkable), key, "left")
    rows = rows.unionByName(checked.where(~has_ids), allowMissingColumns=True)
    status = (
        F.when(F.size("errors") > 0, "invalid")
        .when(F.col("step").isNull() & has_ids, "circular")
        .when(F.col("answered").isNull(), "unanswered")
        .otherwise("ok")
    )
    quoted = lambda c: F.coalesce(F.expr(f"substring(to_json(array({c})), 2, length(to_json(array({c}))) - 2)"), F.lit("null"))
    member = lambda name, value: F.concat(F.lit(f'"{name}":'), value)
    message = F.concat(
        F.lit("{"),
        F.concat_ws(",", member("arguments", F.coalesce("arguments", F.lit("null"))), member("id", quoted("call_id")), member("name", quoted("name")), member("result", quoted("content"))),
        F.lit("}"),
    )
    return rows.select(*key, "step", "turn", "name", "arguments", "errors", status.alias("status"), message.alias("message"))
