"""Link tool calls of conversations with their results and write them as canonical JSON.

Everything is a join, a grouping or a column expression.  A row is one call, or
a result that stands with no call, so a conversation may have any number of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: JSON types as Spark names them.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*",
}

FURTHER_RESULT = "further result to a call"
UNCALLED_RESULT = "result without a call"


@dataclass(frozen=True)
class Parameter:
    """One argument of a tool; ``type`` is a JSON type."""

    name: str
    type: str
    required: bool = True


def problem(name: Column, arguments: Column, tools: dict[str, list[Parameter]]) -> Column:
    """The first thing that is wrong with a call, or null.  ``arguments`` is a variant."""

    def wrong(parameter: Parameter) -> Column:
        kind = F.schema_of_variant(F.try_variant_get(arguments, f"$.{parameter.name}", "variant"))
        missing = F.lit(f"missing {parameter.name}") if parameter.required else F.lit(None).cast("string")
        return F.when(kind.isNull() | (kind == "VOID"), missing).when(
            ~kind.rlike(f"^({TYPES[parameter.type]})$"), F.lit(f"{parameter.name} is not of type {parameter.type}")
        )

    checks = F.when(name.isNull() | ~name.isin(*tools), F.lit("unknown tool")).when(
        arguments.isNull() | ~F.coalesce(F.schema_of_variant(arguments), F.lit("")).startswith("OBJECT"),
        F.lit("arguments are no JSON object"),
    )
    return reduce(
        lambda found, tool: found.when(name == tool, F.coalesce(*map(wrong, tools[tool]), F.lit(None).cast("string"))), tools, checks
    )


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level: 0 without known predecessors, else one more than the highest of them.

    Each round takes away the calls that wait for none of the rest.  Calls that
    wait for each other in a circle, and those behind them, have a null level.
    """
    key = ["conv_id", "call_id"]
    nodes = calls.select(*key).distinct().checkpoint(eager=True)
    links = calls.select(*key, F.explode("after").alias("before")).filter("before is not null").distinct()
    links = links.join(nodes.select("conv_id", F.col("call_id").alias("before")), ["conv_id", "before"]).checkpoint(eager=True)
    waiting, level, done = nodes, 0, None
    while True:
        rest = waiting.select("conv_id", F.col("call_id").alias("before"))
        still = links.join(rest, ["conv_id", "before"], "left_semi").select(*key).distinct()
        split = waiting.join(still.withColumn("_held", F.lit(True)), key, "left").checkpoint(eager=True)
        free = split.filter("_held is null").select(*key, F.lit(level).alias("level"))
        done = free if done is None else done.unionByName(free)
        held = split.filter("_held").select(*key)
        counts = split.agg(F.count("*"), F.count("_held")).first()
        if counts[1] in (0, counts[0]):
            return done.unionByName(held.withColumn("level", F.lit(None).cast("int")))
        waiting, level = held, level + 1


def linked_calls(calls: DataFrame, results: DataFrame, tools: dict[str, list[Parameter]]) -> DataFrame:
    """Every call with its result, its place and its canonical JSON, and every result that no call row holds.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text) and after
    (ids of the calls whose results it uses).  ``results``: conv_id, turn,
    call_id and content.  Columns: conv_id, turn, call_id, level (calls of a
    lower level come first), name, problem (null for a valid call), answered
    and json.  In the JSON, names are in order, blanks are left out and absent
    fields too.  Of several results to one call the earliest stands with the call; rows
    that share an id each get it.  A call without id is never answered and has
    no level.  Every other result has a row of its own, with its turn, null for
    answered, and a problem: it is a further result, or there is no such call.
    """
    in_order = Window.partitionBy("conv_id", "call_id").orderBy("turn", "content")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    ranked = results.filter(named).select("conv_id", "turn", "call_id", "content", F.row_number().over(in_order).alias("_n"))
    first = ranked.filter("_n = 1").select(
        F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), F.struct("turn", "content").alias("_result")
    )
    called = calls.select("conv_id", "call_id").distinct()
    key = ["conv_id", "call_id"]
    further = ranked.filter("_n > 1").join(called, key, "left_semi").withColumn("problem", F.lit(FURTHER_RESULT))
    uncalled = results.filter(named).join(called, key, "left_anti").unionByName(results.filter(~named))
    others = further.drop("_n").unionByName(
        uncalled.select("conv_id", "turn", "call_id", "content", F.lit(UNCALLED_RESULT).alias("problem"))
    ).select(
        "conv_id", "turn", "call_id", F.lit(None).cast("int").alias("level"), F.lit(None).cast("string").alias("name"), "problem",
        F.lit(None).cast("boolean").alias("answered"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result"))).alias("json"),
    )
    levels = call_levels(calls.filter("conv_id is not null and call_id is not null")).select(
        F.col("conv_id").alias("_level_conv"), F.col("call_id").alias("_level_call"), "level"
    )
    return (
        calls.select("conv_id", "turn", "call_id", "name", F.try_parse_json("arguments").alias("arguments"))
        .join(first, (F.col("conv_id") == F.col("_conv")) & (F.col("call_id") == F.col("_call")), "left")
        .join(levels, (F.col("conv_id") == F.col("_level_conv")) & (F.col("call_id") == F.col("_level_call")), "left")
        .select(
            "conv_id", "turn", "call_id", "level", "name",
            problem(F.col("name"), F.col("arguments"), tools).alias("problem"),
            F.col("_result").isNotNull().alias("answered"),
            F.to_json(F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("_result.content").alias("result"))).alias("json"),
        )
        .unionByName(others)
    )
