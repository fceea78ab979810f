"""Linking tool calls of conversations with their results.

Calls and results meet by a hash join on their identifier. A call may use the
results of earlier ones; calls are ordered so that each comes after all that it
needs. Arguments are checked against the tool's schema, and every exchange is
written as canonical JSON (sorted keys, no spaces), so that equal exchanges have
equal text.
"""

from __future__ import annotations

import json
import math
import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikemart.llm.texts import stored

_TYPES = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool) or isinstance(v, float) and v.is_integer(),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "boolean": lambda v: isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}
_KEYWORDS = set(
    "type enum const minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength pattern minItems maxItems uniqueItems "
    "prefixItems items minProperties maxProperties required properties patternProperties additionalProperties propertyNames "
    "allOf anyOf oneOf not $ref".split()
)
# These say nothing about which values are valid.
_NOTES = set("title description default examples deprecated readOnly writeOnly format $schema $comment $defs definitions".split())


class _Unsupported(Exception):
    """A schema uses a keyword that is not understood."""


def problem(value, schema, place: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema, or None.

    Understands `_KEYWORDS`, with references inside the schema. What it does not
    understand, and a schema that is none, is a problem too: nothing passes unchecked.
    """
    try:
        return _problem(value, schema, place, schema)
    except _Unsupported as e:
        return f"schema: {e} is not supported"
    except RecursionError:
        return "schema: refers to itself without end"
    except (TypeError, KeyError, AttributeError, ValueError, IndexError, re.error):
        return "schema: malformed"


def _same(value):
    """A form that is equal for equal JSON values only: 1 equals 1.0 but not true."""
    if isinstance(value, dict):
        return "object", frozenset((k, _same(v)) for k, v in value.items())
    if isinstance(value, list):
        return "array", tuple(map(_same, value))
    return isinstance(value, bool), value


def _referred(reference: str, root):
    """The part of the schema that a reference names."""
    if reference != "#" and not reference.startswith("#/"):
        raise _Unsupported(f"$ref {reference}")
    for name in reference.split("/")[1:]:
        name = unquote(name).replace("~1", "/").replace("~0", "~")
        root = root[int(name)] if isinstance(root, list) else root[name]
    return root


def _problem(value, schema, place: str, root) -> str | None:
    if isinstance(schema, bool):
        return None if schema else f"{place}: not allowed"
    for keyword in sorted(schema.keys() - _KEYWORDS - _NOTES):
        raise _Unsupported(keyword)
    fits = lambda part: _problem(value, part, place, root) is None
    if "$ref" in schema and (found := _problem(value, _referred(schema["$ref"], root), place, root)):
        return found
    if "type" in schema:
        kinds = schema["type"] if isinstance(schema["type"], list) else [schema["type"]]
        if not any([_TYPES[kind](value) for kind in kinds]):
            return f"{place}: not of type {' or '.join(kinds)}"
    if "enum" in schema and _same(value) not in map(_same, schema["enum"]) or "const" in schema and _same(value) != _same(schema["const"]):
        return f"{place}: not an accepted value"
    if _TYPES["number"](value) and not (
        schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf)
        and ("exclusiveMinimum" not in schema or value > schema["exclusiveMinimum"])
        and ("exclusiveMaximum" not in schema or value < schema["exclusiveMaximum"])
    ):
        return f"{place}: out of range"
    for kind, unit in ((str, "Length"), (list, "Items"), (dict, "Properties")):
        if isinstance(value, kind) and not schema.get(f"min{unit}", 0) <= len(value) <= schema.get(f"max{unit}", math.inf):
            return f"{place}: wrong length"
    if isinstance(value, str) and "pattern" in schema and not re.search(schema["pattern"], value):
        return f"{place}: does not match the pattern"
    for part in schema.get("allOf", []):
        if found := _problem(value, part, place, root):
            return found
    if "anyOf" in schema and not any([fits(part) for part in schema["anyOf"]]) or "oneOf" in schema and sum([fits(part) for part in schema["oneOf"]]) != 1:
        return f"{place}: fits none or too many of the choices"
    if "not" in schema and fits(schema["not"]):
        return f"{place}: not allowed"
    if isinstance(value, dict):
        known, patterns, other = schema.get("properties", {}), schema.get("patternProperties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{place}.{name}: missing"
        for name in sorted(value):
            if found := _problem(name, schema.get("propertyNames", True), f"{place}.{name}", root):
                return found
            parts = [known[name]] if name in known else []
            parts += [part for pattern, part in patterns.items() if re.search(pattern, name)]
            if not parts and other is False:
                return f"{place}.{name}: unknown"
            for part in parts or [other]:
                if found := _problem(value[name], part, f"{place}.{name}", root):
                    return found
    if isinstance(value, list):
        first, rest = schema.get("prefixItems", []), schema.get("items", True)
        if isinstance(rest, list):
            raise _Unsupported("a list of items")
        if schema.get("uniqueItems") and len(set(map(_same, value))) < len(value):
            return f"{place}: repeated items"
        for i, item in enumerate(value):
            if found := _problem(item, first[i] if i < len(first) else rest, f"{place}[{i}]", root):
                return found
    return None


def _not_json(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def canonical(value) -> str:
    """JSON text with sorted keys and no spaces."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def exchange(call_id, name, arguments, schema, content) -> tuple[str | None, str | None]:
    """Canonical JSON of a call with its result, and what is wrong with it.

    Without readable arguments there is no JSON.
    """
    if name is None:
        return None, "no call"
    try:
        value = json.loads(arguments or "", parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None, "arguments: not JSON"
    try:
        wrong = "unknown tool" if schema is None else problem(value, json.loads(schema))
    except (ValueError, RecursionError):
        wrong = "schema: not JSON"
    return canonical({"id": call_id, "name": name, "arguments": value, "result": content}), wrong or (None if content is not None else "no result")


def depths(calls: DataFrame) -> DataFrame:
    """Per (conv_id, call_id): level, the longest chain of calls that must come before it; null in or behind a circle.

    A call that needs several others has one row for each, in `after`. Calls that
    need one other form chains, and every round doubles how far back each call has
    looked, so a chain of n calls takes about log2(n) joins. Calls that need
    several are then settled as soon as all that they need are.
    """
    at = ["conv_id", "call_id"]
    named = calls.where("conv_id is not null and call_id is not null").select(*at, "after").distinct()
    known = named.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("there")).distinct()
    links = stored(named.join(known, ["conv_id", "after"], "left").select(*at, F.when(F.col("there"), F.col("after")).alias("after")).distinct(), "call-links")
    nodes = links.groupBy(*at).agg(F.count("after").alias("n"), F.min("after").alias("after"))
    one = F.col("n") == 1
    # `start` is where the chain of a call begins: a call that needs none or several.
    state = nodes.select(*at, "n", F.when(one, F.col("after")).alias("after"), F.when(one, F.col("after")).otherwise(F.col("call_id")).alias("start"), one.cast("long").alias("level"))
    state = stored(state, "call-order")
    rounds = state.count().bit_length() + 1
    while rounds and not state.where("after is not null").isEmpty():
        before = state.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("start").alias("first"), F.col("level").alias("more"))
        further = state.join(before, ["conv_id", "after"], "left")
        level = F.col("level") + F.coalesce("more", F.lit(0))
        state = stored(further.select(*at, "n", F.col("next").alias("after"), F.coalesce("first", "start").alias("start"), level.alias("level")), "call-order")
        rounds -= 1
    chains = state.where("after is null")
    if state.where("n > 1").isEmpty():
        return state.select(*at, F.when(F.col("after").isNull(), F.col("level")).alias("level"))

    needed = chains.select("conv_id", F.col("call_id").alias("after"), "start", (F.col("level") + 1).alias("more"))
    several = links.where("after is not null").join(state.where("n > 1").select(*at), at)
    waiting = stored(several.join(needed, ["conv_id", "after"], "left").select(*at, "start", "more"), "call-order")
    settled = stored(state.where("n = 0").select("conv_id", F.col("call_id").alias("start"), F.lit(0).cast("long").alias("base")), "call-order")
    while True:
        reached = waiting.join(settled, ["conv_id", "start"], "left").groupBy(*at).agg(F.max(F.col("more") + F.col("base")).alias("base"), F.count("base").alias("ready"), F.count("*").alias("all"))
        new = stored(reached.where("ready = all").select("conv_id", F.col("call_id").alias("start"), "base"), "call-order")
        if new.isEmpty():
            break
        settled = stored(settled.union(new), "call-order")
        waiting = stored(waiting.join(new.select("conv_id", F.col("start").alias("call_id")), at, "left_anti"), "call-order")
    found = chains.join(settled, ["conv_id", "start"]).select(*at, (F.col("level") + F.col("base")).alias("level"))
    return state.select(*at).join(found, at, "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame, needs: DataFrame | None = None) -> DataFrame:
    """One row per call, and one per result without a call.

    `calls` has conv_id, turn, call_id, name, arguments (JSON text) and after
    (the call whose result it uses, or null); `results` has conv_id, turn,
    call_id and content; `schemas` has one row per tool: name and schema (JSON
    text). `needs` (conv_id, call_id, after) names further calls whose results a call
    uses, one a row. Returns conv_id, call_id, turn, level, name, json and problem (null if all is
    well). Ordered by level, then turn, each call follows those it needs.
    Of several results for one call the first turn counts; repeated calls are
    each returned with the same result. Calls without an identifier get none.
    """
    first = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("r"))
    first = first.select("conv_id", "call_id", "r.content", F.col("r.turn").alias("result_turn"))
    asked = calls.select("conv_id", "call_id", "turn", "name", "arguments", "after")
    order = asked.select("conv_id", "call_id", "after")
    order = order if needs is None else order.unionByName(needs.join(asked.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_semi").select(order.columns))
    linked = asked.join(first, ["conv_id", "call_id"], "left").join(depths(order), ["conv_id", "call_id"], "left").join(schemas.select("name", "schema"), "name", "left")
    orphans = first.join(asked.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "left_anti")
    columns = ["conv_id", "call_id", "turn", "level", "name", "arguments", "schema", "content"]
    rows = linked.select(*columns).unionByName(orphans.select("conv_id", "call_id", F.col("result_turn").alias("turn"), "content"), allowMissingColumns=True)

    def run(batches):
        for batch in batches:
            made = [exchange(*r) for r in zip(*(batch.column(c).to_pylist() for c in ("call_id", "name", "arguments", "schema", "content")))]
            texts = [pa.array([m[i] for m in made], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns[:5]), *texts], names=[*columns[:5], "json", "problem"])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join(f"{c} {kinds[c]}" for c in columns[:5]) + ", json string, problem string")
