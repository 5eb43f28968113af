"""The fields that JSON documents really hold, at any depth, with the kinds of their values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.session import saved

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """JSON parsed in plans that are made meanwhile may repeat a key in one object; otherwise such a text is no value."""
    before = spark.conf.get(_REPEATED_KEYS)
    spark.conf.set(_REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_KEYS, before)


def json_kind(value: Column) -> Column:
    """string, number, boolean, object, array or null: the JSON type of a variant."""
    schema = F.schema_of_variant(value)
    kind = F.when(value.isNull() | F.is_variant_null(value), F.lit("null"))
    for name in ("object", "array", "string", "boolean"):
        kind = kind.when(schema.startswith(name.upper()), F.lit(name))
    return kind.otherwise(F.lit("number"))


def _inner_fields(parent: Column) -> Column:
    """The members of an object: their dotted names, kinds and values."""
    entries = F.map_entries(parent["value"].cast("map<string, variant>"))
    return F.transform(entries, lambda e: F.struct(
        F.concat(parent["name"], e["key"]).alias("name"), json_kind(e["value"]).alias("kind"), e["value"].alias("value")))


def field_kinds(documents: DataFrame, keep: Sequence[str], body: str = "body") -> DataFrame:
    """keep..., field and kind: a row for each field of each document, named ``outer.inner`` if it lies in an inner object.

    ``body`` is a variant; one that is no object has no fields.  A document is walked one depth at a time, until
    none has objects left, and stays one row until the end.  A field occurs once for each kind that it has there.
    """
    root = F.struct(F.lit("").alias("name"), F.col(body).alias("value"))
    now = documents.where(json_kind(F.col(body)) == "object").select(
        *keep, F.array(root).alias("_open"), F.array().cast("array<struct<name: string, kind: string>>").alias("_found"))
    while True:
        inner = now.select(*keep, "_found", F.flatten(F.transform("_open", _inner_fields)).alias("_inner"))
        found = F.concat("_found", F.transform("_inner", lambda f: F.struct(f["name"], f["kind"])))
        objects = F.transform(F.filter("_inner", lambda f: f["kind"] == "object"),
                              lambda f: F.struct(F.concat(f["name"], F.lit(".")).alias("name"), f["value"]))
        now = saved(inner.select(*keep, objects.alias("_open"), found.alias("_found")))
        if now.where(F.size("_open") > 0).isEmpty():
            each = now.select(*keep, F.explode(F.array_distinct("_found")).alias("_f"))
            return each.select(*keep, F.col("_f.name").alias("field"), F.col("_f.kind").alias("kind"))
