"""Tool calls of conversations: linked to their results, put in order, validated and written as canonical JSON.

Everything here is a column expression or a join; no Python runs in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Type names of a parameter schema, and how the type of such a value begins.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DECIMAL|DOUBLE)", "boolean": "BOOLEAN",
         "object": "OBJECT", "array": "ARRAY"}


def _problems(arguments: Column, fields: Column) -> Column:
    """What is wrong with a call's arguments, in the order of the names."""
    given = F.from_json(arguments, "map<string,variant>")
    kind = lambda name: F.schema_of_variant(F.try_element_at(given, name))
    expected = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    wrong = F.transform(fields, lambda f: (
        F.when(~F.map_contains_key(given, f["name"]), F.when(f["required"], F.concat(F.lit("missing "), f["name"])))
         .when(~F.coalesce(F.rlike(kind(f["name"]), F.concat(F.lit("^"), F.try_element_at(expected, f["type"]))), F.lit(False)),
               F.concat(F.lit("not "), f["type"], F.lit(": "), f["name"]))))
    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(fields, lambda f: f["name"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    is_object = F.try_parse_json(arguments).isNotNull() & F.trim(arguments).startswith("{")
    return (F.when(~F.coalesce(is_object, F.lit(False)), F.array(F.lit("arguments are no JSON object")))
             .when(fields.isNull(), F.array(F.lit("unknown tool")))
             .otherwise(F.array_sort(F.filter(F.concat(wrong, unknown), lambda p: p.isNotNull()))))


def _order(calls: DataFrame, folder: str) -> DataFrame:
    """``ready`` and ``step`` of the calls that the order of turns does not place.

    A call is ready at its own turn or, if that is later, when the last call it waits for is ready.
    Only calls that wait for a later turn move, and those behind them that are overtaken.  Calls that
    are ready at the same turn and wait for each other get steps, one round for each.
    """
    spark, keys = calls.sparkSession, ["conv_id", "call_id"]
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-2**63)).alias("turn")
    known = calls.select("conv_id", F.col("call_id").alias("need"), turn.alias("need_turn"))
    waits = calls.select(*keys, turn, F.explode("needs").alias("need")).join(known, ["conv_id", "need"])
    waits.write.parquet(f"{folder}/waits")
    waits = spark.read.parquet(f"{folder}/waits")
    as_need = lambda df, *more: df.select("conv_id", F.col("call_id").alias("need"), *more)

    moved, done = waits.where("need_turn > turn").groupBy(*keys).agg(F.max("need_turn").alias("ready")), 0
    while True:
        moved.write.parquet(f"{folder}/ready/round={done}")
        newest = spark.read.parquet(f"{folder}/ready/round={done}")
        ready = spark.read.parquet(f"{folder}/ready").groupBy(*keys).agg(F.max("ready").alias("ready"))
        if newest.isEmpty():
            break
        moved = (waits.join(as_need(newest, F.col("ready").alias("later")), ["conv_id", "need"]).where("later > turn")
                      .groupBy(*keys).agg(F.max("later").alias("later")).join(ready, keys, "left")
                      .where("ready is null or later > ready").select(*keys, F.col("later").alias("ready")))
        done += 1

    together = (waits.join(ready, keys, "left").join(as_need(ready, F.col("ready").alias("need_ready")), ["conv_id", "need"], "left")
                     .where("coalesce(need_ready, need_turn) = coalesce(ready, turn)").select(*keys, "need"))
    together.write.parquet(f"{folder}/together")
    together = spark.read.parquet(f"{folder}/together")
    waiting = together.select(*keys).distinct()
    settled = together.select("conv_id", F.col("need").alias("call_id")).distinct().join(waiting, keys, "left_anti")
    settled, done = settled.withColumn("step", F.lit(0)), 0
    while True:
        settled.write.parquet(f"{folder}/steps/round={done}")
        steps = spark.read.parquet(f"{folder}/steps").drop("round")
        if spark.read.parquet(f"{folder}/steps/round={done}").isEmpty():
            break
        settled = (together.join(steps, keys, "left_anti").join(as_need(steps, "step"), ["conv_id", "need"], "left")
                           .groupBy(*keys).agg(F.max("step").alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
                           .where("open = 0").select(*keys, (F.col("step") + 1).alias("step")))
        done += 1
    placed = waiting.join(steps, keys, "left").withColumn("waits", F.lit(True)).join(ready, keys, "full")
    placed.write.parquet(f"{folder}/order")
    return spark.read.parquet(f"{folder}/order")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame, folder: str) -> DataFrame:
    """One row per tool call, with its result, its place in the order, its problems and canonical JSON.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments`` (JSON text); ``results``
    has ``conv_id``, ``turn``, ``call_id`` and ``content``; ``schemas`` has ``name`` and ``fields``, an
    array of ``name``, ``type`` and ``required``.  Other columns are not read.

    A call waits for another if an argument is ``{"$result": "<call id>"}``.  Sorting a conversation by
    ``ready``, ``step``, ``turn`` and ``call_id`` puts every call after those it waits for.  ``ready`` is
    the turn at which all of them have been made.  ``step`` orders calls that are ready at one turn; it is
    null for those that wait in a circle, or at its turn for one.  Finding the order takes one round for
    each call of the longest row in which calls wait for the same or a later turn.  ``problems`` is empty for valid arguments.  ``json`` has sorted keys
    and no optional white space; arguments that are no JSON stay as text.

    Calls and results without an id or a conversation are left out.  Of calls or results that repeat an
    id in a conversation, one of the earliest turn counts.  A result that comes before its call is not linked.  Tables
    of the run are written to ``folder``, which must be new and shared by the cluster.
    """
    keys = ["conv_id", "call_id"]
    whole = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    # The hash settles ties in the same way for the order, which needs no texts, and for the calls.
    calls = calls.where(whole).select(*keys, "turn", F.xxhash64("name", "arguments").alias("version"), "name", "arguments")
    needs = F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")),
                                                  F.lit(r'\{\s*"\$result"\s*:\s*"([^"]+)"\s*\}')))
    order = _order(calls.groupBy(*keys).agg(F.min(F.struct("turn", "version", needs.alias("needs"))).alias("call"))
                        .select(*keys, "call.turn", "call.needs"), folder)
    both = calls.select(*keys, F.struct("turn", "version", "name", "arguments").alias("call")).unionByName(
        results.where(whole).select(*keys, F.struct("turn", "content").alias("result")), allowMissingColumns=True)
    fields = schemas.where("name is not null").groupBy("name").agg(F.min("fields").alias("fields"))
    linked = (both.groupBy(*keys).agg(F.min("call").alias("call"), F.min("result").alias("result")).where("call is not null")
                  .select(*keys, "call.turn", "call.name", "call.arguments", "result", F.col("result.turn").alias("result_turn"))
                  .join(order, keys, "left").join(fields, "name", "left")
                  .withColumn("ready", F.greatest("turn", "ready"))
                  .withColumn("step", F.when(F.col("waits"), F.col("step")).otherwise(0)))
    in_time = F.col("result_turn") >= F.col("turn")
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct("arguments")))
    linked = (linked.withColumn("problems", _problems(F.col("arguments"), F.col("fields")))
                    .withColumn("result", F.when(in_time, F.col("result.content")))
                    .withColumn("linked", F.coalesce(in_time, F.lit(False)))
                    .withColumn("arguments", arguments))
    quoted = lambda column: F.coalesce(F.to_json(F.try_variant_get(F.to_variant_object(F.struct(F.col(column).alias("x"))),
                                                                   "$.x", "variant")), F.lit("null"))
    json = F.concat(F.lit('{"arguments":'), "arguments", F.lit(',"id":'), quoted("call_id"), F.lit(',"name":'), quoted("name"),
                    F.lit(',"result":'), quoted("result"), F.lit("}"))
    return linked.select("conv_id", "call_id", "turn", "ready", "step", "name", "linked", "problems", json.alias("json"))
