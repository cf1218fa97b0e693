"""Tool calls without identifiers."""

from tablesentry.llm.tool_calls import call_steps, linked_calls


def test_calls_without_an_id_stay_apart(spark):
    # Made-up calls: some lack the call's id, some the conversation's, one both; two are equal.
    calls = [(1, None, 1, "add", "{}"), (1, None, 3, "add", '{"x":1}'), (None, "a", 1, "add", "{}"), (None, "a", 1, "add", "{}"), (None, None, None, None, None), (1, "a", 5, "add", "{}")]
    found = linked_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string"),
        spark.createDataFrame([(1, None, 2, "stray"), (None, "a", 2, "stray"), (1, "a", 6, "yes")], "conv_id long, call_id string, turn int, content string"),
        spark.createDataFrame([("add", "{}")], "name string, schema string"),
    ).collect()
    rows = sorted(((r.conv_id, r.call_id, r.turn, r.name, r.arguments, r.status) for r in found), key=str)
    status = lambda c: "invalid" if c[3] is None else "ok" if c[0] and c[1] else "unanswered"
    assert rows == sorted(((*c[:4], c[4] or "{}", status(c)) for c in calls), key=str)


def _steps(spark, rows, **limit):
    calls = spark.createDataFrame(rows, "conv_id long, call_id string, uses array<string>")
    return {(r.conv_id, r.call_id): r.step for r in call_steps(calls, **limit).collect()}


def test_steps_follow_the_uses(spark):
    # Made-up calls: a chain of 200, a branch, a use of an unknown id, and a circle with a call behind it.
    rows = [(1, f"c{i}", [f"c{i - 1}"] if i else []) for i in range(200)]
    rows += [(2, "a", []), (2, "b", ["a", "none"]), (2, "c", ["a", "b"]), (3, "x", ["y"]), (3, "y", ["x"]), (3, "z", ["y"]), (3, "w", ["gone"])]
    wanted = {(1, f"c{i}"): i + 1 for i in range(200)} | {(2, "a"): 1, (2, "b"): 2, (2, "c"): 3, (3, "w"): 1}
    assert _steps(spark, rows) == wanted
    short = [r for r in rows if r[0] != 1]
    assert _steps(spark, short, task_uses=0) == {k: v for k, v in wanted.items() if k[0] != 1}


def test_odd_arguments(spark):
    # Made-up arguments: half an emoji, whole and broken numbers, null, text that is no JSON.
    given = ['{"n":"\\ud83d cut off"}', '{"n":2.0}', '{"n":2.5}', None, "{n", '{"n":1e400}']
    calls = [(1, f"c{i}", i, "count", text) for i, text in enumerate(given)]
    results = [(1, f"c{i}", 9, "done") for i in range(len(given))]
    found = linked_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn int, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn int, content string"),
        spark.createDataFrame([("count", '{"properties":{"n":{"type":"integer"}}}')], "name string, schema string"),
    )
    rows = {r.call_id: (r.status, r.arguments, r.errors) for r in found.collect()}
    broken = ("invalid", None, ["arguments: not valid JSON"])
    assert rows["c0"] == rows["c4"] == rows["c5"] == broken
    assert rows["c1"] == ("ok", '{"n":2}', []) and rows["c3"] == ("ok", "{}", [])
    assert rows["c2"] == ("invalid", '{"n":2.5}', ["n: not of type integer"])
    assert linked_calls(found.select("conv_id", "call_id", "turn", "name", "arguments").limit(0), found.selectExpr("conv_id", "call_id", "turn", "message content").limit(0), spark.createDataFrame([], "name string, schema string")).count() == 0
