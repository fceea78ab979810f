"""Linking of tool calls; all calls and results are made up for the test."""

from __future__ import annotations

from strikemart.llm.tool_calls import canonical, depths, link_tool_calls, problem


def test_calls_meet_results_in_order(spark):
    calls = spark.createDataFrame(
        [
            (1, 5, "c", "add", '{"b": 2, "a": 1}', "b"),
            (1, 3, "b", "add", '{"a": "x"}', "a"),
            (1, 1, "a", "add", '{"a": 1}', None),
            (1, 1, "a", "add", '{"a": 1}', None),
            (2, 1, "x", "none", "{}", "y"),
            (2, 2, "y", "add", "not json", "x"),
            (None, None, None, None, None, None),
        ],
        "conv_id long, turn long, call_id string, name string, arguments string, after string",
    )
    results = spark.createDataFrame([(1, 2, "a", "late"), (1, 1, "a", "first"), (1, 6, "c", "é"), (3, 1, "z", "alone")], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", '{"type":"object","properties":{"a":{"type":"integer"}}}')], "name string, schema string")
    rows = link_tool_calls(calls, results, schemas).collect()
    found = {r["call_id"]: r for r in rows}
    assert len(rows) == 8
    assert [found[c]["level"] for c in "abcxy"] == [0, 1, 2, None, None]
    assert found["c"]["json"] == '{"arguments":{"a":1,"b":2},"id":"c","name":"add","result":"é"}'
    assert '"result":"first"' in found["a"]["json"]
    assert [found[c]["problem"] for c in "abcxyz"] == [None, "arguments.a: not of type integer", None, "unknown tool", "arguments: not JSON", "no call"]
    assert link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_schema_rules():
    schema = {"type": "object", "required": ["n"], "additionalProperties": False, "properties": {"n": {"type": "array", "items": {"enum": [1, 2]}}}}
    assert problem({"n": [1, 2]}, schema) is None
    assert problem({}, schema) == "arguments.n: missing"
    assert problem({"n": [3]}, schema) == "arguments.n[0]: not an accepted value"
    assert problem({"n": [], "m": 1}, schema) == "arguments.m: unknown"
    assert canonical({"b": 1, "a": [True, None]}) == '{"a":[true,null],"b":1}'


def test_more_schema_rules():
    schema = {
        "$defs": {"code": {"type": "string", "pattern": "^[a-z]+$", "maxLength": 3}},
        "properties": {"a": {"type": ["string", "null"]}, "b": {"$ref": "#/$defs/code"}, "c": {"anyOf": [{"const": 1}, {"type": "array", "minItems": 1}]}},
    }
    assert problem({"a": None, "b": "abc", "c": [0]}, schema) is None
    assert problem({"c": 1.0}, schema) is None
    for wrong in ({"a": 1}, {"b": "abcd"}, {"b": "A"}, {"c": True}, {"c": []}):
        assert problem(wrong, schema).startswith("arguments.")
    assert problem({}, {"unevaluatedProperties": False}) == "schema: unevaluatedProperties is not supported"
    assert problem({}, {"$ref": "#"}).startswith("schema:") and problem({}, {"type": "text"}) == "schema: malformed"


def test_a_call_comes_after_all_it_needs(spark):
    links = [("a", None), ("b", "a"), ("c", "b"), ("d", "a"), ("d", "c"), ("e", "d"), ("f", "e"), ("f", "a"), ("x", "y"), ("y", "x"), ("z", "x"), ("z", "a"), ("w", "z")]
    rows = spark.createDataFrame([(1, *link) for link in links], "conv_id long, call_id string, after string")
    found = {r["call_id"]: r["level"] for r in depths(rows).collect()}
    assert found == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4, "f": 5, "x": None, "y": None, "z": None, "w": None}
