"""From raw documents to token ids: five stages, each a job of its own that can be run again.

``run`` writes what each stage returns as Parquet in the shared checkpoint
folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm import benchmark_leaks, language, near_duplicates, pieces, secrets
from hostelry.llm.common import materialize, read_table
from hostelry.session import work_folder

#: Below this score a text is further from every language than any prose: half its n-grams would be at random places.
LEAST_LANGUAGE_SCORE = 0.25
#: Texts that share so many hundredths of their shingles are near duplicates.
NEAR_DUPLICATE_PERCENT = 80


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that are written in one of the languages learnt from them."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    row = docs.select(F.struct(*columns).alias("row"), F.col("text"))
    found = language.identify_languages(row, language.learnt_from(docs), ["row"])
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents without near duplicates of one with a smaller id; of rows that repeat an id, one stays and is judged by its text."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    counted = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = materialize(counted.where("n > 1").select("doc_id"))
    if not repeated.isEmpty():
        once = materialize(docs.join(repeated, "doc_id", "left_semi").select(columns).dropDuplicates(["doc_id"]))
        docs = docs.join(repeated, "doc_id", "left_anti").select(columns).unionByName(once)
    spare = near_duplicates.near_duplicates(docs, percent=NEAR_DUPLICATE_PERCENT).where("not kept").select("doc_id").distinct()
    return docs.join(spare, "doc_id", "left_anti").select(columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that quote no passage of the benchmark."""
    return benchmark_leaks.without_passages(docs, read_table(spark, base_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and n_chars counted anew."""
    masked = secrets.mask_secrets(docs)
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return masked.select(*[length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in masked.columns])


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of every document."""
    return pieces.encode_texts(docs, pieces.default_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("secrets", without_secrets),
    ("pieces", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the last stage makes of the documents under ``base_dir``."""
    docs, folder = read_table(spark, base_dir, "documents"), work_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
