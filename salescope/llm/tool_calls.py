"""Tool calls of chat logs: linked, ordered, validated and serialised.

Calls and results arrive as separate messages, possibly out of order.  They are
joined by conversation and call identifier.  An argument can refer to another
call's result as ``{{call id}}``.  A call's level is one more than the highest
level among the calls that it needs, so sorting by level puts every call after
what it depends on.  All of it is DataFrame functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.json_schemas import canonical, schema_problems
from salescope.operators.joins import broadcast_if_small
from salescope.sources.worktables import cut_lineage

KEY = ["conv_id", "call_id"]
REFERENCE = r"\{\{([^{}]+)\}\}"


def _calls(messages: DataFrame) -> DataFrame:
    """One row per call identifier; if it is repeated, the earliest call."""
    each = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select(
        "conv_id", F.col("call.id").alias("call_id"), F.struct("turn", "place", "call.name", "call.arguments").alias("call"))
    return each.groupBy(*KEY).agg(F.min("call").alias("call"), F.count("*").alias("n_calls"))


def _results(messages: DataFrame) -> DataFrame:
    each = messages.where("role = 'tool'").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), F.struct("turn", "text").alias("result"))
    return each.groupBy(*KEY).agg(F.min("result").alias("result"), F.count("*").alias("n_results"))


def call_levels(needs: DataFrame) -> DataFrame:
    """``level`` of every call in ``needs`` (``conv_id``, ``call_id``,
    ``needed``) that does not depend on itself.

    A round settles all calls whose needs are settled.  It also lets every call
    that waits for one with a single open need wait for that need instead, so a
    chain takes as many rounds as its length has binary digits.  Calls that
    nothing is known of, such as ones that need nothing, have level 0.
    """
    def link(needed: Column, links: Column) -> Column:
        # Only circles grow beyond this.
        return F.struct(needed.alias("needed"), F.least(links, F.lit(1 << 29)).alias("links"))

    waiting = cut_lineage(needs.distinct().groupBy(*KEY).agg(
        F.lit(0).alias("level"), F.collect_list(link(F.col("needed"), F.lit(1))).alias("open")))
    settled = waiting.where("size(open) = 0")
    while True:
        others = settled.unionByName(waiting).select(
            "conv_id", F.col("call_id").alias("needed"), F.col("level").alias("reached"), F.col("open").alias("beyond"))
        n_open, after = F.coalesce(F.size("beyond"), F.lit(0)), F.get("beyond", F.lit(0))
        moved = waiting.select(*KEY, "level", F.inline("open")).join(others, ["conv_id", "needed"], "left").select(
            *KEY, F.greatest("level", F.when(n_open <= 1, F.least(F.col("links") + F.coalesce("reached", F.lit(0)),
                                                                  F.lit(1 << 29)))).alias("level"),
            F.when(n_open == 1, link(after["needed"], F.col("links") + after["links"]))
            .when(n_open > 1, link(F.col("needed"), F.col("links"))).alias("next"))
        now = cut_lineage(
            moved.groupBy(*KEY, "next.needed").agg(F.max("level").alias("level"), F.max("next").alias("next"))
            .groupBy(*KEY).agg(F.max("level").alias("level"), F.collect_list("next").alias("open")))
        ready = now.where("size(open) = 0")
        if ready.isEmpty():
            return settled.select(*KEY, "level")
        settled, waiting = settled.unionByName(ready), now.where("size(open) > 0")


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call identifier of each conversation.

    ``messages``: conv_id, turn, role, text, tool_calls (array of id, name and
    arguments as JSON text) and tool_call_id.  ``tools``: name and parameters
    (JSON Schema text).  Returns ``level`` (null for calls in a circle or in need
    of one), turns, ``problems``, ``valid`` and ``record``: the linked call as
    canonical JSON with sorted keys and no blanks.

    Arguments are checked at any depth (see ``schema_problems``); keywords of a
    schema that are not checked are a problem of every call under it.

    Sorted by level, the rows of a conversation are in topological
    order.  Results without a call and calls without a result are rows with a
    problem.  Of repeated identifiers, the earliest call and result count, and
    the repetition is a problem.  Calls and results without conversation or
    identifier cannot be linked; each side is reported under null.
    """
    links = cut_lineage(_calls(messages).join(_results(messages).hint("shuffle_hash"), KEY, "full"))
    needs = links.select(*KEY, F.explode(F.regexp_extract_all("call.arguments", F.lit(REFERENCE), 1)).alias("needed"))
    # References to calls that do not exist hold up nobody.
    waiting = cut_lineage(needs.distinct().join(
        links.where("call is not null").select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]))
    levels = call_levels(waiting)
    dependent = waiting.select(*KEY).distinct().join(levels, KEY, "left").withColumn("dependent", F.lit(True))
    schemas = cut_lineage(tools.select(F.col("name").alias("tool"), "parameters").where("tool is not null")
                          .groupBy("tool").agg(F.min("parameters").alias("parameters")))
    given = links.where("call is not null").select(
        *KEY, F.col("call.name").alias("tool"), F.try_parse_json("call.arguments").alias("value"))
    found = schema_problems(given.where(_is_object(F.col("value"))), KEY, schemas)
    # Calls without an identifier are one row under null, as above.
    found = found.select(*[F.col(name).alias(f"of_{name}") for name in KEY], "found")
    checked = (links.join(dependent, KEY, "left").withColumn("tool", F.col("call.name"))
               .join(broadcast_if_small(schemas.select("tool", F.lit(True).alias("known_tool")), schemas.count()), "tool", "left")
               .join(found, F.col("conv_id").eqNullSafe(F.col("of_conv_id")) & F.col("call_id").eqNullSafe(F.col("of_call_id")), "left"))
    no = F.array().cast("array<string>")

    def flag(test: Column, text: str) -> Column:
        return F.when(test, F.array(F.lit(text))).otherwise(no)

    level = F.when(F.col("dependent").isNull(), F.lit(0)).otherwise(F.col("level"))
    problems = F.concat(
        flag(F.col("call").isNull(), "result without a call"), flag(F.col("result").isNull(), "call without a result"),
        flag(F.col("n_calls") > 1, "repeated call"), flag(F.col("n_results") > 1, "repeated result"),
        flag(level.isNull(), "circular"),
        F.when(F.col("call").isNull(), no)
        .when(~_is_object(F.try_parse_json("call.arguments")), F.array(F.lit("arguments are no JSON object")))
        .when(F.col("known_tool").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.coalesce("found", no)))
    record = F.struct(F.try_parse_json("call.arguments").alias("arguments"), F.col("call_id").alias("id"),
                      F.col("tool").alias("name"), F.col("result.text").alias("result"))
    return checked.select(
        "conv_id", "call_id", level.alias("level"), F.col("call.turn").alias("call_turn"),
        F.col("result.turn").alias("result_turn"), "tool", problems.alias("problems"),
        canonical(F.try_parse_json(F.to_json(record))).alias("record")
    ).withColumn("valid", F.size("problems") == 0)
