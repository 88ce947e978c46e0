"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents
with the same columns, whatever further columns they have; the last one adds the
number of the copy. Documents without text have no language and go at once. The
first stage lowers the session's number of rows in an Arrow batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.decontamination import find_leaks
from pulseframe.llm.jobs import surrogate_key
from pulseframe.llm.language import UNDETERMINED, fit_languages, identify_languages
from pulseframe.llm.mixing import count_words, mix_sources
from pulseframe.llm.personal_data import replace_personal_data
from pulseframe.llm.set_join import link_similar
from pulseframe.operators.joins import broadcast_if_small
from pulseframe.session import scratch_path, shared_dir


#: Documents that go to Python at once. They may be long, so these are fewer than Spark's default.
BATCH_ROWS = 2000


def _packed(docs: DataFrame, *also) -> DataFrame:
    """Documents as one column ``row``, so that no operator's column can clash with theirs."""
    return docs.select(F.struct("*").alias("row"), "text", *also)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a letter, those in no learned language, and those that none explains better than all others together."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    found = identify_languages(_packed(docs), fit_languages(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= 0.5) & F.col("fits")).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies, and repeated rows once."""
    others = link_similar(docs).where("component_id <> doc_id").select(F.col("doc_id").alias("_other")).distinct().checkpoint()
    kept = docs.join(broadcast_if_small(others), docs["doc_id"] == F.col("_other"), "left_anti")
    # Few ids are repeated, if any; only their rows are moved to be compared.
    again = broadcast_if_small(docs.groupBy(F.col("doc_id").alias("_again")).count().where("count > 1").select("_again"))
    repeated = kept["doc_id"].eqNullSafe(F.col("_again"))
    return kept.join(again, repeated, "left_anti").union(kept.join(again, repeated, "left_semi").distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_leaks(_packed(docs), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select("row.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    done = replace_personal_data(_packed(docs), surrogate_key(spark))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return done.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def mix_by_weight(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat and drop documents so that every source comes near its target; ``copy`` counts from 1.

    Only ids, sources and sizes are mixed; texts are not moved for it. Rows that share an id are taken equally often.
    """
    shared_dir(spark)
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    taken = mix_sources(sized).groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0").checkpoint()
    mixed = docs.join(broadcast_if_small(taken), docs["doc_id"].eqNullSafe(F.col("_taken")))
    return mixed.select(*(docs[c] for c in docs.columns if c != "copy"), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_weight),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
