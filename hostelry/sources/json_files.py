"""JSON exchange files: envelopes with source field names, and one-object lookup files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.sources.uploads import CARD_SOURCE_FIELDS, CLIENT_BODY_FIELDS

_CANONICAL_TO_SOURCE = {v: k for k, v in CLIENT_BODY_FIELDS.items()}
_CARD_TO_SOURCE = {v: k for k, v in CARD_SOURCE_FIELDS.items()}


def client_envelopes(regs: DataFrame) -> DataFrame:
    """Registrations (doc_key, doc_type, id, client_id, card, arrival_text, nights, services, room_id)
    as envelopes {index, doc_type, id, body} whose body uses the source field names."""
    card = F.when(F.col("card").isNotNull(), F.struct(
        *[F.col("card")[c].alias(src) for c, src in _CARD_TO_SOURCE.items()]))
    body = F.struct(
        F.col("client_id").alias(_CANONICAL_TO_SOURCE["client_id"]),
        card.alias(_CANONICAL_TO_SOURCE["card"]),
        F.col("arrival_text").alias(_CANONICAL_TO_SOURCE["arrival_date"]),
        F.col("nights").alias(_CANONICAL_TO_SOURCE["nights"]),
        F.col("services").alias(_CANONICAL_TO_SOURCE["services"]),
        F.col("room_id").alias(_CANONICAL_TO_SOURCE["room_id"]),
    )
    return regs.select(F.col("doc_key").alias("index"), F.coalesce("doc_type", F.lit("client")).alias("doc_type"),
                       "id", body.alias("body"))


def write_json(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with JSON Lines files (UTF-8, non-ASCII written as is)."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON Lines or pretty-printed JSON arrays with an explicit schema."""
    return spark.read.schema(schema).option("multiLine", "false").json(path)


def read_lookup_object(spark: SparkSession, path: str) -> DataFrame:
    """A file holding one JSON object of name -> text, as rows (ordinal, category, description).

    Each file is read whole (it is a single small object); ordinals follow
    the ascending code-point order of the names.
    """
    m = spark.read.text(path, wholetext=True).select(F.from_json("value", "map<string,string>").alias("m"))
    pairs = m.select(F.explode(F.map_entries(F.col("m"))).alias("e")).select(
        F.col("e.key").alias("category"), F.col("e.value").alias("description"))
    return ordinal_by_name(pairs)


def ordinal_by_name(pairs: DataFrame) -> DataFrame:
    """Add the 0-based rank of ``category`` in ascending code-point order (a small lookup)."""
    from pyspark.sql import Window

    return pairs.select((F.row_number().over(Window.orderBy("category")) - 1).cast("int").alias("ordinal"),
                        "category", "description")
