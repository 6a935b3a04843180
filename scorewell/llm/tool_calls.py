"""Linking tool calls of conversations to their results.

Calls and results meet by their identifier. A call may use the result of
another one, its parent; calls are put in an order in which every parent comes
first. Arguments are checked against the tool's schema, and each linked call
becomes one line of canonical JSON: sorted keys, no spaces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.llm.storage import saved

_TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical_json(value: object) -> str:
    """One text for equal values; a ValueError for numbers that JSON cannot hold."""
    return _writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _writable(text: str) -> str:
    """The text with halves of surrogate pairs, which no file can hold, as escapes."""
    return text.encode("utf-8", "backslashreplace").decode()


def schema_error(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks its schema, or None.

    Knows ``type``, ``enum``, ``minimum``, ``maximum``, ``properties``,
    ``required``, ``additionalProperties`` and ``items``.
    """
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("number", "integer")):
        return f"{at} is no {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the allowed values"
    if kind in ("number", "integer") and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := [k for k in schema.get("required", []) if k not in value]:
            return f"{at}.{missing[0]} is missing"
        if schema.get("additionalProperties") is False and (more := sorted(set(value) - set(known))):
            return f"{at}.{more[0]} is not allowed"
        return next((e for k in sorted(known) if k in value and (e := schema_error(value[k], known[k], f"{at}.{k}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((e for i, x in enumerate(value) if (e := schema_error(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """``conv_id, call_id, step, valid, error, message``, one row per call and per result without a call.

    ``calls`` has ``conv_id, call_id, parent_id, name, arguments`` (JSON text)
    and ``results`` has ``conv_id, call_id, content``; other columns are ignored.
    ``step`` is 0 for a call without a parent in the conversation, and one more
    than its parent's otherwise, so sorting by it puts parents first. Calls
    that wait for each other in a circle, or for one that does, have no step
    and are invalid. Of calls, or of results, with the same identifier the
    smallest by text is linked. The others, and rows with a null identifier,
    are invalid rows of their own. A call without a result is valid and has a
    null result.
    """
    key = ["conv_id", "call_id"]
    single, unlinked_calls = _one_per_identifier(calls, ["name", "arguments", "parent_id"])
    answers, unlinked_results = _one_per_identifier(results, ["content"])
    linked = single.join(call_steps(single), key, "left").withColumn("called", F.lit(True)).join(answers, key, "full")
    rows = linked.unionByName(unlinked_calls.withColumn("called", F.lit(True)), True).unionByName(unlinked_results, True)

    @F.pandas_udf("error string, message string")
    def written(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in parts:
            yield pd.DataFrame([_message(schemas, *row) for row in zip(*columns)], columns=["error", "message"])

    done = rows.withColumn("written", written("fault", "called", F.col("call_id").cast("string"), "name", "arguments", "content", "step"))
    return done.select(*key, "step", F.col("written.error").isNull().alias("valid"), "written.error", "written.message")


def _one_per_identifier(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The smallest row of every identifier, and all other rows with their ``fault``."""
    key = ["conv_id", "call_id"]
    # Written once, so that the row numbers last.
    numbered = saved(rows.select(*key, *columns, F.monotonically_increasing_id().alias("row")), "numbered")
    first = saved(numbered.dropna(subset=key).groupBy(*key).agg(F.min(F.struct(*columns, "row")).alias("_")).select(*key, "_.*"), "linked")
    fault = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no identifier").otherwise("identifier is taken")
    others = numbered.join(first.select("row"), "row", "left_anti").withColumn("fault", fault)
    return first.drop("row"), others.drop("row", "parent_id")


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step``; null for calls in a circle or behind one.

    Each round a call looks twice as far up its line of parents, so the rounds
    grow with the logarithm of the longest line.
    """
    key = ["conv_id", "call_id"]
    parents = calls.select("conv_id", F.col("call_id").alias("up"))
    up = saved(calls.select(*key, F.col("parent_id").alias("up")).join(parents.withColumn("found", F.lit(1)), ["conv_id", "up"], "left")
               .select(*key, F.when(F.col("found") == 1, F.col("up")).alias("up"), F.coalesce("found", F.lit(0)).cast("long").alias("step")), "steps")
    waiting, reach, calls_left = up.where("up IS NOT NULL").count(), 1, up.count()
    while waiting and reach <= calls_left:
        above = up.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("step").alias("more"))
        up = saved(up.join(above, ["conv_id", "up"], "left").select(
            *key, F.col("next").alias("up"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "steps")
        waiting, reach = up.where("up IS NOT NULL").count(), 2 * reach
    return up.select(*key, F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def _message(schemas: dict, fault: object, called: object, call_id: object, name: object, arguments: object, content: object,
             step: object) -> tuple[str | None, str]:
    null = lambda x: None if pd.isna(x) else x
    fault, call_id, name, arguments, content = map(null, (fault, call_id, name, arguments, content))
    if null(called) is None:
        return fault or "result without a call", canonical_json({"id": call_id, "result": content})
    try:
        parsed, error = json.loads(arguments or ""), None
    except (ValueError, RecursionError):
        parsed, error = arguments, "arguments are no JSON"
    if name not in schemas:
        error = "unknown tool"
    error = fault or error or schema_error(parsed, schemas[name]) or ("waits for itself" if null(step) is None else None)
    message = {"id": call_id, "name": name, "arguments": parsed, "result": content}
    try:
        return error and _writable(error), canonical_json(message)
    except (ValueError, RecursionError):
        return "arguments are no JSON", canonical_json(message | {"arguments": arguments})
