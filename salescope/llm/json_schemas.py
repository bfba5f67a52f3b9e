"""Checks of JSON values against JSON Schemas, with DataFrame functions only.

Schemas and values are both taken apart into one row per place, such as
``filter/sizes/*`` for the items of an array; a join by place then checks values
at any depth.  Keywords that are not checked are reported, never passed over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.joins import broadcast_if_small
from salescope.sources.worktables import cut_lineage

CHECKED = ["type", "enum", "const", "properties", "required", "additionalProperties", "items", "minimum", "maximum",
           "exclusiveMinimum", "exclusiveMaximum", "minLength", "maxLength", "minItems", "maxItems"]
SAYS_NOTHING = ["title", "description", "default", "examples", "$schema", "$id", "$comment", "deprecated"]
RULES = ("struct<type:variant,`enum`:array<variant>,const:variant,properties:map<string,variant>,required:array<string>,"
         "additionalProperties:variant,items:variant,minimum:double,maximum:double,exclusiveMinimum:double,"
         "exclusiveMaximum:double,minLength:long,maxLength:long,minItems:long,maxItems:long>")
TOKEN = "(-?[0-9][0-9.eE+-]*|[^0-9-]+|-)"  # a number, or what lies between numbers
ESCAPES = [("\\\\", "\x01"), ('\\"', "\x02")]  # JSON text never holds these control characters themselves
NO_NAMES = "array<string>"


def canonical(value: Column) -> Column:
    """A variant as JSON text with sorted keys and no blanks; equal values give
    equal text.  Numbers with a fraction, an exponent or more than 18 digits are
    taken as double precision."""
    def number(token: Column) -> Column:
        double = token.cast("double")
        whole = (double == F.floor(double)) & (F.abs(double) < 1e18)
        return F.when(token.rlike("^-?[0-9]{1,18}$"), token).when(whole, double.cast("long").cast("string")).otherwise(double.cast("string"))

    def outside(part: Column) -> Column:
        tokens = F.regexp_extract_all(part, F.lit(TOKEN), F.lit(1))
        return F.array_join(F.transform(tokens, lambda token: F.when(token.rlike("^-?[0-9]"), number(token)).otherwise(token)), "")

    # With escaped signs out of the way, every second part between quotes is a string.
    text = F.to_json(value)
    for escaped, stand_in in ESCAPES:
        text = F.replace(text, F.lit(escaped), F.lit(stand_in))
    parts = F.transform(F.split(text, '"'), lambda part, i: F.when(i % 2 == 0, outside(part)).otherwise(part))
    text = F.array_join(parts, '"')
    for escaped, stand_in in ESCAPES[::-1]:
        text = F.replace(text, F.lit(stand_in), F.lit(escaped))
    return text


def _inside(path: Column, name: Column | str) -> Column:
    name = F.lit(name) if isinstance(name, str) else name
    return F.when(path == "", name).otherwise(F.concat(path, F.lit("/"), name))


def schema_places(tools: DataFrame) -> DataFrame:
    """(tool, path, rules) for every place that a tool's schema describes."""
    level = tools.select("tool", F.lit("").alias("path"), F.try_parse_json("parameters").alias("node"))
    levels = []
    while True:
        level = cut_lineage(level.withColumn("text", F.to_json("node")).select(
            "tool", "path", F.from_json("text", RULES).alias("rules"), F.json_object_keys("text").alias("keywords")))
        if levels and level.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(level)
        named = level.select("tool", "path", F.explode("rules.properties").alias("name", "node"))
        items = level.where("rules.items is not null").select("tool", _inside(F.col("path"), "*").alias("path"), F.col("rules.items").alias("node"))
        level = named.select("tool", _inside(F.col("path"), F.col("name")).alias("path"), "node").unionByName(items)


def _value_places(values: DataFrame, keys: list[str], depth: int) -> DataFrame:
    """(*keys, tool, path, value) down to ``depth``."""
    level = values.select(*keys, "tool", F.lit("").alias("path"), "value")
    levels = [level]
    for _ in range(depth):
        each = level.select(*keys, "tool", "path", F.explode(F.coalesce(
            F.map_entries(F.try_variant_get("value", "$", "map<string,variant>")),
            F.transform(F.try_variant_get("value", "$", "array<variant>"), lambda item: F.struct(F.lit("*").alias("key"), item.alias("value"))))).alias("part"))
        level = each.select(*keys, "tool", _inside(F.col("path"), F.col("part.key")).alias("path"), F.col("part.value").alias("value"))
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def _kind(value: Column) -> Column:
    name, number = F.schema_of_variant(value), F.try_variant_get(value, "$", "double")
    return (F.when(name == "VOID", "null").when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
            .when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object")
            .when(number == F.floor(number), "integer").otherwise("number"))


def _problems(value: Column, rules: Column, path: Column) -> Column:
    """What is wrong with one value, as an array of texts."""
    kind, number, text = _kind(value), F.try_variant_get(value, "$", "double"), F.try_variant_get(value, "$", "string")
    no = F.array().cast(NO_NAMES)
    names = F.when(kind == "object", F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")))
    types = F.coalesce(F.try_variant_get(rules["type"], "$", "array<string>"), F.array(F.try_variant_get(rules["type"], "$", "string")))
    fits = F.exists(types, lambda wanted: (wanted == kind) | ((wanted == "number") & (kind == "integer")))
    closed = F.coalesce(F.try_variant_get(rules["additionalProperties"], "$", "boolean") == F.lit(False), F.lit(False))
    allowed = F.transform(F.coalesce(rules["enum"], F.when(rules["const"].isNotNull(), F.array(rules["const"]))), canonical)
    size = F.when(kind == "array", F.size(F.try_variant_get(value, "$", "array<variant>")))
    is_number, length = kind.isin("integer", "number"), F.when(kind == "string", F.length(text))
    outside = ((is_number & ((number < rules["minimum"]) | (number > rules["maximum"]) | (number <= rules["exclusiveMinimum"])
                             | (number >= rules["exclusiveMaximum"])))
               | (length < rules["minLength"]) | (length > rules["maxLength"]) | (size < rules["minItems"]) | (size > rules["maxItems"]))

    def said(what: str, found: Column) -> Column:
        return F.coalesce(F.transform(F.array_sort(found), lambda name: F.concat(F.lit(f"{what}: "), _inside(path, name))), no)

    def flag(what: str, wrong: Column) -> Column:
        return F.when(wrong, F.array(F.concat(F.lit(f"{what}: "), path))).otherwise(no)

    return F.concat(
        said("missing", F.array_except(F.when(kind == "object", rules["required"]), names)),
        said("unknown", F.when(closed, F.array_except(names, F.coalesce(F.map_keys(rules["properties"]), no)))),
        flag("wrong type", rules["type"].isNotNull() & ~F.coalesce(fits, F.lit(False))),
        flag("not allowed", ~F.array_contains(allowed, canonical(value))), flag("out of range", outside))


def schema_problems(values: DataFrame, keys: list[str], tools: DataFrame) -> DataFrame:
    """(*keys, found): what is wrong with each value, if anything.

    ``values`` has ``keys``, ``tool`` and a variant ``value``; ``tools`` one row per
    ``tool`` with its JSON Schema ``parameters``.
    """
    places = cut_lineage(schema_places(tools))
    depth = places.agg(F.max(F.when(F.col("path") != "", F.size(F.split("path", "/"))).otherwise(0))).first()[0] or 0
    joined = _value_places(values, keys, depth).join(
        broadcast_if_small(places.select("tool", "path", "rules"), places.count()), ["tool", "path"])
    wrong = joined.select(*keys, F.explode(_problems(F.col("value"), F.col("rules"), F.col("path"))).alias("problem"))
    # A schema for further properties is not followed either.
    extra = F.when(F.schema_of_variant("rules.additionalProperties").startswith("OBJECT"), F.array(F.lit("additionalProperties")))
    ignored = F.array_union(F.array_except("keywords", F.array(*map(F.lit, CHECKED + SAYS_NOTHING))), F.coalesce(extra, F.array().cast(NO_NAMES)))
    unchecked = places.select("tool", F.explode(ignored).alias("keyword")).distinct()
    wrong = wrong.unionByName(values.join(unchecked, "tool").select(*keys, F.concat(F.lit("not checked: "), "keyword").alias("problem")))
    return wrong.groupBy(*keys).agg(F.array_sort(F.collect_set("problem")).alias("found"))
