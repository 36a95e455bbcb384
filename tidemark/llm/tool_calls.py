"""Linking tool calls of chat logs to their results, as plain DataFrame steps.

Training data for tool use needs each call with its result, in an order in which
every call comes after those whose results it uses, with arguments that fit the
tool's schema, in one canonical spelling. A call is linked to the result with its
identifier, in the same conversation; if an identifier recurs there, the n-th call
gets the n-th result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

# JSON Schema type names and the variant types that satisfy them
_TYPES = {"string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT",
          "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "array": "ARRAY<.*", "object": "OBJECT<.*"}


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call, and one per result without a call.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON text), after (array of
    call_ids whose results it uses; may be null). ``results``: conv_id, call_id,
    turn, content. ``parameters``: tool, parameter, type (a JSON Schema type),
    required. Other columns are ignored.

    Returns conv_id, call_id, step (0 for calls that use no other call; else one
    more than the latest of those), turn, tool, problems (sorted; empty if all is
    well) and message: canonical JSON with sorted keys and no blanks. Problems:
    ``no_call``, ``no_result``, ``result_before_call``, ``unknown_tool``,
    ``invalid_json``, ``missing:<parameter>``, ``type:<parameter>``,
    ``unexpected:<parameter>``, ``cycle`` (step is null). Rows with a null
    conv_id or call_id are linked to nothing. Uses of unknown calls do not count.
    """
    key = ["conv_id", "call_id", "nth"]
    nth = lambda order: F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy(*order))
    asked = calls.select("conv_id", "call_id", F.col("turn").alias("turn"), "tool", "arguments", "after",
                         nth(["turn", "tool", "arguments"]).alias("nth"))
    answered = results.select("conv_id", "call_id", F.col("turn").alias("answered"), "content",
                              F.lit(True).alias("has_result"), nth(["turn", "content"]).alias("nth"))
    schemas = parameters.where(F.col("tool").isNotNull() & F.col("parameter").isNotNull()).groupBy("tool").agg(
        F.array_sort(F.collect_set(F.struct("parameter", "type", "required"))).alias("schema"))
    steps = _steps(asked)
    linked = (asked.withColumn("has_call", F.lit(True)).join(answered, key, "full")
              .join(schemas, "tool", "left").join(steps, ["conv_id", "call_id"], "left")
              .withColumn("given", F.try_parse_json("arguments")))
    linked = linked.withColumn("given", F.when(F.schema_of_variant("given").startswith("OBJECT<"), F.col("given")))
    values = F.expr("cast(given as map<string, variant>)")
    called = F.col("has_call").isNotNull()
    problems = F.when(~called, F.array(F.lit("no_call"))).otherwise(F.array_sort(F.array_compact(F.concat(
        F.array(
            F.when(F.col("has_result").isNull(), F.lit("no_result")),
            F.when(F.col("answered") < F.col("turn"), F.lit("result_before_call")),
            F.when(F.col("schema").isNull(), F.lit("unknown_tool")),
            F.when(F.col("given").isNull(), F.lit("invalid_json")),
            F.when(F.col("step") < 0, F.lit("cycle"))),
        F.coalesce(F.transform("schema", lambda p: _problem(p, values)), F.array()),
        F.coalesce(F.transform(F.array_except(F.map_keys(values), F.col("schema.parameter")),
                               lambda name: F.concat(F.lit("unexpected:"), name)), F.array())))))
    # a variant keeps an object's keys sorted, so its JSON is canonical
    message = F.struct(F.col("given").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
                       F.col("content").alias("result"))
    return linked.select(
        "conv_id", "call_id",
        F.when(called, F.when(F.coalesce("step", F.lit(0)) >= 0, F.coalesce("step", F.lit(0)))).alias("step"),
        F.coalesce("turn", "answered").alias("turn"), "tool", problems.alias("problems"),
        F.to_json(message).alias("message"))


def _problem(parameter: Column, values: Column) -> Column:
    """What is wrong with one declared parameter, or null."""
    name = parameter["parameter"]
    kind = F.schema_of_variant(F.try_element_at(values, name))
    fits = reduce(lambda rest, t: F.when(parameter["type"] == t[0], kind.rlike(f"^({t[1]})$")).otherwise(rest),
                  _TYPES.items(), F.lit(True))
    return F.when(values.isNotNull(), F.when(kind.isNull() | (kind == "VOID"), F.when(
        parameter["required"], F.concat(F.lit("missing:"), name))).when(~fits, F.concat(F.lit("type:"), name)))


def _steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) of the calls that use others, level by level: a
    call's step is known once those of all calls it uses are. What is left when a
    level adds nothing uses itself, at some remove: step -1. One job per level of
    the longest chain."""
    known = calls.select("conv_id", "call_id").distinct()
    uses = stored(calls.select("conv_id", "call_id", F.explode("after").alias("used")).distinct()
            .join(known.withColumnRenamed("call_id", "used"), ["conv_id", "used"]), "call-uses")
    waiting = uses.select("conv_id", "call_id").distinct()
    level = 1
    done = known.join(waiting, ["conv_id", "call_id"], "left_anti").limit(0).withColumn("step", F.lit(0))
    open_uses = stored(uses.join(waiting.withColumnRenamed("call_id", "used"), ["conv_id", "used"],
                                 "left_semi"), "call-uses")
    while not waiting.isEmpty():
        blocked = open_uses.select("conv_id", "call_id").distinct()
        ready = stored(waiting.join(blocked, ["conv_id", "call_id"], "left_anti"), "call-steps")
        if ready.isEmpty():
            return done.unionByName(waiting.withColumn("step", F.lit(-1)))
        done = done.unionByName(ready.withColumn("step", F.lit(level)))
        waiting = stored(waiting.join(ready, ["conv_id", "call_id"], "left_anti"), "call-steps")
        open_uses = stored(open_uses.join(ready.withColumnRenamed("call_id", "used"), ["conv_id", "used"],
                                          "left_anti"), "call-uses")
        level += 1
    return done
