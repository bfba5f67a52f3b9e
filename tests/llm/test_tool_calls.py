# The chat turns below are made up for the tests.
import json
import random

from pyspark.sql import functions as F

from salescope.llm.tool_calls import call_levels, link_tool_calls

SCHEMA = "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string"
TOOLS = [("find", json.dumps({"type": "object", "properties": {
    "query": {"type": "string"}, "limit": {"type": "integer"}, "order": {"type": "string", "enum": ["new", "old"]},
    "ratio": {"type": "number"}}, "required": ["query"], "additionalProperties": False})), ("free", "{}")]


def call(conv, turn, *calls):
    return (conv, turn, "assistant", None, [(i, name, args) for i, name, args in calls], None)


def result(conv, turn, call_id, text):
    return (conv, turn, "tool", text, None, call_id)


def test_links_orders_and_validates(spark):
    messages = [
        (1, 0, "user", "hi", None, None),
        result(1, 1, "a", "früh"), call(1, 2, ("a", "find", '{"query": "x", "limit": 2, "ratio": 1.5}')),
        call(1, 3, ("c", "free", '{"z": "{{b}}", "a": [1, {"y": null, "x": true}]}'), ("b", "free", '{"from": "{{a}}"}')),
        result(1, 4, "b", "B"), result(1, 5, "c", "C"), result(1, 6, "c", "C again"),
        call(2, 0, ("a", "find", '{"limit": "2", "order": "best", "other": 1}'), ("b", "none", "{}"), ("c", "free", "[1]"), ("d", "free", None)),
        result(2, 1, "x", None),
        call(3, 0, ("a", "free", '{"v": "{{b}}"}'), ("b", "free", '{"v": "{{a}}"}'), ("c", "free", '{"v": "{{a}}{{gone}}"}')),
        call(3, 1, ("d", "free", '{"v": "{{gone}}"}')), call(3, 2, ("d", "free", "{}")),
        call(None, 0, (None, "free", "{}")),
    ]
    tools = spark.createDataFrame(TOOLS, "name string, parameters string").withColumn("level", F.lit(1))
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(
        spark.createDataFrame(messages, SCHEMA).withColumn("call", F.lit(0)), tools).collect()}
    assert len(got) == 13
    assert {k[1]: (r.level, r.problems) for k, r in got.items() if k[0] == 1} == {
        "a": (0, []), "b": (1, []), "c": (2, ["repeated result"])}
    assert got[1, "c"].record == '{"arguments":{"a":[1,{"x":true,"y":null}],"z":"{{b}}"},"id":"c","name":"free","result":"C"}'
    assert got[1, "a"].valid and got[1, "a"].result_turn == 1 and "früh" in got[1, "a"].record
    none = "call without a result"
    assert got[2, "a"].problems == [none, "missing: query", "not allowed: order", "unknown: other", "wrong type: limit"]
    assert got[2, "b"].problems == [none, "unknown tool"]
    assert got[2, "c"].problems == got[2, "d"].problems == [none, "arguments are no JSON object"]
    assert got[2, "x"].problems == ["result without a call"]
    assert [got[3, x].level for x in "abcd"] == [None, None, None, 0]
    assert "circular" in got[3, "a"].problems and "repeated call" in got[3, "d"].problems
    assert (None, None) in got


def test_very_long_texts(spark):
    text = 'say "1.50" \\ and\n' * 50_000
    messages = [call(1, 0, ("a", "free", json.dumps({"v": text, "n": 1.50}))), result(1, 1, "a", text)]
    got = link_tool_calls(spark.createDataFrame(messages, SCHEMA), spark.createDataFrame(TOOLS, "name string, parameters string")).first()
    assert json.loads(got.record) == {"arguments": {"n": 1.5, "v": text}, "id": "a", "name": "free", "result": text} and got.valid


def test_empty_tables(spark):
    messages, tools = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "name string, parameters string")
    assert link_tool_calls(messages, tools).count() == 0


def test_dependent_calls_in_one_message_have_levels(spark):
    messages = [call(1, 0, ("a", "free", "{}"), ("b", "free", '{"v": "{{a}}"}'))]
    got = link_tool_calls(spark.createDataFrame(messages, SCHEMA), spark.createDataFrame(TOOLS, "name string, parameters string"))
    assert {r.call_id: r.level for r in got.collect()} == {"a": 0, "b": 1}


def test_levels_of_long_chains_and_random_graphs(spark):
    rng = random.Random(3)
    graphs = {0: {i: {i - 1} for i in range(1, 300)}, 1: {1: {2}, 2: {3}, 3: {1}, 4: {3, 0}, 5: {0}}}
    graphs |= {g: {i: set(rng.choices(range(i), k=rng.randint(1, 3))) for i in range(1, 25)} for g in range(2, 8)}
    expected = {}
    for g, needs in graphs.items():
        levels = {0: 0}
        for _ in needs:
            levels |= {i: 1 + max(levels[j] for j in js) for i, js in needs.items() if js <= levels.keys()}
        expected |= {(g, str(i)): level for i, level in levels.items() if i}
    rows = [(g, str(i), str(j)) for g, needs in graphs.items() for i, js in needs.items() for j in js]
    got = call_levels(spark.createDataFrame(rows, "conv_id long, call_id string, needed string")).collect()
    assert {(r.conv_id, r.call_id): r.level for r in got} == expected and len(got) == len(expected)


def test_nested_arguments_bounds_and_equal_numbers(spark):
    schema = {"type": "object", "properties": {
        "n": {"type": "integer", "minimum": 1, "maximum": 5}, "name": {"type": ["string", "null"], "maxLength": 3},
        "filter": {"type": "object", "required": ["size"], "additionalProperties": False, "properties": {
            "size": {"enum": [1, 2.5, "x"]}, "tags": {"type": "array", "maxItems": 2, "items": {"type": "string"}}}}}}
    tools = [("deep", json.dumps(schema)), ("odd", json.dumps({"properties": {"a": {"pattern": "^x"}}}))]
    given = {"a": {"n": 2.0, "name": None, "filter": {"size": 1.0, "tags": ["u", "v"]}}, "b": {"n": 99, "name": "long"},
             "c": {"n": 1.5, "filter": {"tags": ["u", 1, "w"], "other": 1}}, "d": {"filter": {"size": 3}}}
    calls = [(key, "deep", json.dumps(value)) for key, value in given.items()] + [("e", "odd", "{}")]
    calls += [("f", "free", '{"z": 1e2, "y": 0.50, "x": "1e2 \\" 0.50"}'), ("g", "free", '{"x": "1e2 \\" 0.50", "y": 5e-1, "z": 100}')]
    got = {r.call_id: r for r in link_tool_calls(
        spark.createDataFrame([call(1, 0, *calls)], SCHEMA),
        spark.createDataFrame(tools + TOOLS, "name string, parameters string")).collect()}
    none = "call without a result"
    assert {key: r.problems for key, r in got.items()} == {
        "a": [none], "b": [none, "out of range: n", "out of range: name"],
        "c": [none, "missing: filter/size", "out of range: filter/tags", "unknown: filter/other", "wrong type: filter/tags/*", "wrong type: n"],
        "d": [none, "not allowed: filter/size"], "e": [none, "not checked: pattern"], "f": [none], "g": [none]}
    arguments = [json.loads(got[key].record, parse_float=str, parse_int=str)["arguments"] for key in "fg"]
    assert arguments[0] == arguments[1] == {"x": '1e2 " 0.50', "y": "0.5", "z": "100"}
