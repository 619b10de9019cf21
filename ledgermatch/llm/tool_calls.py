"""Link the tool calls of chats to their results and write them as canonical JSON.

An assistant's message may be a JSON object whose ``tool_calls`` list has objects with
``id``, ``name``, ``arguments`` and perhaps ``after``, a list of call ids whose results
it needs. A tool's message is a JSON object with ``tool_call_id`` and ``content``. Calls
and results meet in a hash join on conversation and id, so that a conversation of any
length is never gathered in one task.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.graph import saved

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}
_CALL = pa.struct([("id", pa.string()), ("name", pa.string()), ("arguments", pa.string()), ("problem", pa.string()), ("after", pa.list_(pa.string()))])


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def problem(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema (``type``, ``enum``,
    ``minimum``, ``maximum``, ``properties``, ``required``, ``additionalProperties`` and
    ``items``), or None."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _KINDS[kind]) or isinstance(value, bool) != (kind == "boolean")):
        return f"{at} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if "minimum" in schema and value < schema["minimum"] or "maximum" in schema and value > schema["maximum"]:
        return f"{at} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
            if name in known and (found := problem(value[name], known[name], f"{at}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((p for n, x in enumerate(value) if (p := problem(x, schema["items"], f"{at}[{n}]"))), None)
    return None


def _object(text: str | None) -> dict:
    try:
        found = json.loads(text) if text and text.lstrip()[:1] == "{" else {}
    except (ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def read_calls(text: str | None, schemas: dict[str, dict]) -> list[dict]:
    """The tool calls of a message, with what is wrong with their arguments."""
    calls, found = _object(text).get("tool_calls"), []
    for call in calls if isinstance(calls, list) else []:
        if isinstance(call, dict) and isinstance(call.get("id"), str):
            name, arguments, after = call.get("name"), call.get("arguments"), call.get("after")
            wrong = problem(arguments, {"type": "object"} | schemas[name]) if isinstance(name, str) and name in schemas else "the tool is unknown"
            after = sorted({x for x in after if isinstance(x, str)}) if isinstance(after, list) else []
            found.append({"id": call["id"], "name": name if isinstance(name, str) else None, "arguments": canonical(arguments), "problem": wrong, "after": after})
    return found


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``id`` and ``step`` of all calls not in or behind a circle."""
    ids = calls.select("conv_id", "id")
    waiting = calls.select("conv_id", "id", F.explode("after").alias("need")).join(ids.withColumnRenamed("id", "need"), ["conv_id", "need"])
    waiting = saved(waiting)
    ready = saved(ids.join(waiting, ["conv_id", "id"], "left_anti").withColumn("step", F.lit(0)))
    done, step = ready, 0
    while not waiting.isEmpty() and not ready.isEmpty():
        step += 1
        met = ready.select("conv_id", F.col("id").alias("need"))
        left = saved(waiting.join(met, ["conv_id", "need"], "left_anti"))
        ready = saved(waiting.select("conv_id", "id").distinct().join(left, ["conv_id", "id"], "left_anti").withColumn("step", F.lit(step)))
        done, waiting = done.union(ready), left
    return done


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each tool call of the chats, with its result.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``schemas`` has a JSON
    schema for the arguments of each tool. Returns ``conv_id``, ``call_id``, ``turn``,
    ``step`` (0, or one more than the last call whose result it needs; null if calls wait
    for each other in a circle), ``status`` (``linked``, ``unanswered``), ``problem`` (what
    is wrong with the arguments, else null) and ``record``, canonical JSON of the call and
    its result. Sorting by step, turn and call_id gives an order in which calls can run.

    Of calls, and of results, with the same id in a conversation the first by turn counts,
    at equal turns the smallest. Needed calls that don't exist are ignored, as are results
    without a call, messages that hold no such object and rows without conv_id or turn.
    There are as many rounds of joins as calls that need each other in a row.
    """

    @F.arrow_udf("array<struct<id string, name string, arguments string, problem string, after array<string>>>")
    def calls_in(texts: pa.Array) -> pa.Array:
        return pa.array([read_calls(t, schemas) for t in texts.to_pylist()], pa.list_(_CALL))

    @F.arrow_udf("struct<id string, content string>")
    def result_in(texts: pa.Array) -> pa.Array:
        found = map(_object, texts.to_pylist())
        rows = [{"id": x["tool_call_id"], "content": canonical(x.get("content"))} if isinstance(x.get("tool_call_id"), str) else None for x in found]
        return pa.array(rows, pa.struct([("id", pa.string()), ("content", pa.string())]))

    @F.arrow_udf("string")
    def record(ids: pa.Array, names: pa.Array, arguments: pa.Array, results: pa.Array) -> pa.Array:
        rows = zip(*(x.to_pylist() for x in (ids, names, arguments, results)))
        return pa.array([canonical({"id": i, "name": n, "arguments": json.loads(a), "result": json.loads(r) if r else None}) for i, n, a, r in rows], pa.string())

    def first(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("conv_id", "id").agg(F.min(F.struct("turn", *columns)).alias("first")).select("conv_id", "id", "first.*")

    messages = messages.where("conv_id is not null and turn is not null")
    calls = messages.where("role = 'assistant'").select("conv_id", "turn", F.inline(calls_in("text")))
    calls = saved(first(calls, "name", "arguments", "problem", "after"))
    results = messages.where("role = 'tool'").select("conv_id", "turn", result_in("text").alias("r")).where("r.id is not null")
    results = first(results.select("conv_id", "turn", "r.*"), "content").drop("turn")
    linked = calls.join(results, ["conv_id", "id"], "left").join(_steps(calls), ["conv_id", "id"], "left")
    status = F.when(F.col("content").isNull(), "unanswered").otherwise("linked")
    return linked.select("conv_id", F.col("id").alias("call_id"), "turn", "step", status.alias("status"), "problem", record("id", "name", "arguments", "content").alias("record"))
