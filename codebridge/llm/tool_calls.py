"""Linking tool calls with their results.

Calls and results are joined by their conversation and the call's identifier,
since many tools count calls anew in each conversation. A call may build on an
earlier one, its parent; its depth in that chain gives a topological order, so
sorting a conversation by ``depth, turn`` puts every call after those it needs.
Depths are found by doubling: each round, a call learns how far its furthest
known ancestor is from that one's own, so even very long chains take few joins.
Arguments are checked against the tool's schema, and each linked call is
written as canonical JSON: sorted keys, no spaces, so equal calls are equal text.
"""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Callable, Mapping
from decimal import Decimal
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.llm.staging import stage

# Keywords of JSON Schema that are checked, and those that only describe.
CHECKED = {
    "type", "enum", "const", "required", "properties", "additionalProperties", "items", "minItems", "maxItems", "uniqueItems",
    "minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum", "multipleOf", "minLength", "maxLength", "pattern", "anyOf", "allOf",
}
DESCRIBING = {"$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated"}
TYPES: dict[str, Callable[[Any], bool]] = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "integer": lambda v: not isinstance(v, bool) and (isinstance(v, int) or isinstance(v, float) and v.is_integer()),
}
# What each limit applies to, what it measures there, and how that compares.
LIMITS: dict[str, tuple[str, Callable[[Any], Any], Callable[[Any, Any], bool]]] = {
    "minimum": ("number", float, operator.ge),
    "maximum": ("number", float, operator.le),
    "exclusiveMinimum": ("number", float, operator.gt),
    "exclusiveMaximum": ("number", float, operator.lt),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}


def check_schema(schema: Any, at: str = "schema") -> None:
    """Raise for a schema with a keyword or type that ``schema_error`` does not check."""
    if isinstance(schema, bool):
        return
    if unknown := set(schema) - CHECKED - DESCRIBING:
        raise ValueError(f"{at}: {', '.join(sorted(unknown))} not supported")
    if wrong := set(_kinds(schema)) - set(TYPES):
        raise ValueError(f"{at}: no type {', '.join(sorted(wrong))}")
    re.compile(schema.get("pattern", ""))
    for name, part in schema.get("properties", {}).items():
        check_schema(part, f"{at}.{name}")
    for keyword in ("additionalProperties", "items"):
        check_schema(schema.get(keyword, True), f"{at}.{keyword}")
    for keyword in ("anyOf", "allOf"):
        for part in schema.get(keyword, ()):
            check_schema(part, f"{at}.{keyword}")


def _kinds(schema: Mapping) -> list[str]:
    kinds = schema.get("type", [])
    return [kinds] if isinstance(kinds, str) else kinds


def _comparable(value: Any) -> Any:
    """A value that equals another only if both are the same JSON: true is not 1, but 1.0 is."""
    if isinstance(value, dict):
        return frozenset((name, _comparable(part)) for name, part in value.items())
    if isinstance(value, list):
        return tuple(map(_comparable, value))
    return (type(value), value) if isinstance(value, bool) else value


def schema_error(value: Any, schema: Any, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema, or null. ``check_schema`` says which schemas are understood."""
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    kinds = _kinds(schema)
    if kinds and not any(TYPES[kind](value) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    allowed = schema.get("enum", [schema["const"]] if "const" in schema else None)
    if allowed is not None and _comparable(value) not in map(_comparable, allowed):
        return f"{at}: not one of the allowed values"
    if schema.get("anyOf") and all(schema_error(value, part, at) for part in schema["anyOf"]):
        return f"{at}: fits none of the schemas allowed"
    parts = [(value, part, at) for part in schema.get("allOf", ())]
    for keyword, (kind, measure, holds) in LIMITS.items():
        if keyword in schema and TYPES[kind](value) and not holds(measure(value), schema[keyword]):
            return f"{at}: breaks {keyword} {schema[keyword]}"
    if "multipleOf" in schema and TYPES["number"](value) and Decimal(str(value)) % Decimal(str(schema["multipleOf"])):
        return f"{at}: no multiple of {schema['multipleOf']}"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        return f"{at}: does not match {schema['pattern']}"
    if isinstance(value, dict):
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}: {name} is missing"
        fields, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        if others is False and (unknown := next((name for name in value if name not in fields), None)) is not None:
            return f"{at}: {unknown} is unknown"
        parts += [(part, fields.get(name, others), f"{at}.{name}") for name, part in value.items()]
    if isinstance(value, list):
        if schema.get("uniqueItems") and len(set(map(_comparable, value))) < len(value):
            return f"{at}: repeated items"
        parts += [(part, schema.get("items", True), f"{at}[{i}]") for i, part in enumerate(value)]
    return next((error for part in parts if (error := schema_error(*part))), None)


def parse_strictly(text: str) -> Any:
    """JSON without repeated keys or numbers that JSON lacks."""

    def fields(pairs: list[tuple[str, Any]]) -> dict:
        if len(found := dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return found

    def no_number(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, object_pairs_hook=fields, parse_constant=no_number)


def canonical(value: Any) -> str:
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()  # half a surrogate pair is no text
    return text


def call_depths(calls: DataFrame) -> DataFrame:
    """``number, depth`` of every call of ``number, up``, its parent's number: 0 without a parent, null if it depends on itself."""
    state = stage(calls.select("number", "up", F.col("up").isNotNull().cast("long").alias("depth")), "call-depths")
    for _ in range(math.ceil(math.log2(state.count() + 1)) + 1):
        if state.where("up IS NOT NULL").isEmpty():
            break
        above = state.select(F.col("number").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        state = state.join(above, "up", "left").select(
            "number", F.col("further").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )
        state = stage(state, "call-depths")
    return state.select("number", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def with_repeats(rows: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Add a ``number`` to each row and whether it is ``repeated``: not the earliest with its conversation and id."""
    rows = stage(rows.select("call_id", "conv_id", "turn", *columns, F.monotonically_increasing_id().alias("number")), label)
    # Combined before the shuffle, so an id that is repeated very often does no harm.
    least = F.min(F.struct("turn", *columns, "number")).alias("least")
    first = rows.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(least).select("least.number", F.lit(True).alias("first"))
    rows = rows.join(stage(first, f"first-{label}"), "number", "left")
    return rows.withColumn("repeated", F.col("call_id").isNotNull() & F.col("first").isNull()).drop("first")


def link(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """``call_id, conv_id, turn, depth, status, error, json`` for every call, and for every result that is linked with none.

    ``calls`` has ``call_id, parent_id, conv_id, turn, name, arguments`` and
    ``results`` has ``call_id, conv_id, turn, content``; ``schemas`` maps tools
    to JSON schemas; one that uses an unsupported keyword is an error. ``status`` is ``linked``, ``no_result`` or ``no_call``, or
    ``repeated_call`` or ``repeated_result``: of calls or results that share
    conversation and id, the one with the earliest turn is linked, and the
    others get a row each. Rows without a conversation count as one.
    ``error`` says what is wrong with a call, which then has no ``json``: an
    unknown tool, arguments that are no JSON or break the schema, or a chain of
    parents that leads back to the call. Rows without an id can't be linked and
    are returned one by one. A parent that isn't among the conversation's calls
    is ignored, and so are other columns.
    """
    for name, schema in schemas.items():
        check_schema(schema, name)
    asked = with_repeats(calls, ["parent_id", "name", "arguments"], "tool-calls")
    known = asked.where("call_id IS NOT NULL")
    parents = known.where("NOT repeated").select(F.col("conv_id").alias("up_conv"), F.col("call_id").alias("up_id"), F.col("number").alias("up"))
    to_parent = F.col("conv_id").eqNullSafe(F.col("up_conv")) & (F.col("parent_id") == F.col("up_id"))
    depths = call_depths(known.select("number", "conv_id", "parent_id").join(parents, to_parent, "left"))
    asked = asked.join(depths, "number", "left").drop("number").withColumn("asked", F.lit(True))

    answered = with_repeats(results, ["content"], "tool-results").drop("number").withColumn("answered", F.lit(True))
    answered = answered.withColumnsRenamed({"call_id": "answer_id", "conv_id": "answer_conv", "turn": "answer_turn"})
    to_call = F.col("conv_id").eqNullSafe(F.col("answer_conv")) & (F.col("call_id") == F.col("answer_id"))
    single = answered.where("NOT repeated AND answer_id IS NOT NULL").drop("repeated")
    linked = asked.where("NOT repeated AND call_id IS NOT NULL").join(single, to_call, "full")
    # Rows without an id, of which there may be very many, stay out of the join.
    for rows, own_id in ((asked, "call_id"), (answered, "answer_id")):
        linked = linked.unionByName(rows.where(f"repeated OR {own_id} IS NULL"), allowMissingColumns=True)

    @F.pandas_udf("error string, json string")
    def written(ids: pd.Series, names: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = []
        for call_id, name, text, content in zip(ids, names, arguments, contents):
            try:
                if name not in schemas:
                    raise ValueError("unknown tool")
                values = parse_strictly(text or "")
                if error := schema_error(values, schemas[name]):
                    raise ValueError(error)
                rows.append((None, canonical({"id": call_id, "name": name, "arguments": values, "result": content})))
            except (ValueError, RecursionError) as error:
                rows.append((str(error), None))
        return pd.DataFrame(rows, columns=["error", "json"])

    linked = linked.withColumn("written", written(F.col("call_id").cast("string"), "name", "arguments", "content"))
    circular = F.col("asked") & F.col("call_id").isNotNull() & F.col("depth").isNull()
    error = F.when(circular, "depends on itself").when(F.col("asked"), F.col("written.error"))
    status = (
        F.when(F.col("repeated"), F.when(F.col("asked"), "repeated_call").otherwise("repeated_result"))
        .when(F.col("asked").isNull(), "no_call").when(F.col("answered").isNull(), "no_result").otherwise("linked")
    )
    return linked.select(
        F.coalesce("call_id", "answer_id").alias("call_id"), F.coalesce("conv_id", "answer_conv").alias("conv_id"), F.coalesce("turn", "answer_turn").alias("turn"), "depth",
        status.alias("status"), error.alias("error"), F.when(error.isNull(), F.col("written.json")).alias("json"),
    )
