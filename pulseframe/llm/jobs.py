"""Named jobs over the text tables: ``(spark, base) -> DataFrame`` over ``<base>/<table>.parquet``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.decontamination import find_leaks
from pulseframe.llm.language import fit_languages, identify_languages
from pulseframe.llm.line_dedup import drop_repeated_lines
from pulseframe.llm.mixing import count_words, mix_sources
from pulseframe.llm.personal_data import replace_personal_data
from pulseframe.llm.quality import fit_quality, score_quality
from pulseframe.llm.sampling import held_out
from pulseframe.llm.set_join import link_similar
from pulseframe.llm.token_counts import count_tokens, read_vocabulary
from pulseframe.llm.toxicity import fit_toxicity, score_toxicity

#: Session setting with the secret key of the surrogates. Set one to get the same surrogates in other sessions.
SURROGATE_KEY = "spark.pulseframe.surrogateKey"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The session's key for surrogates; where none is set, a random one is drawn and set."""
    if not spark.conf.get(SURROGATE_KEY, ""):
        spark.conf.set(SURROGATE_KEY, secrets.token_hex(32))
    return spark.conf.get(SURROGATE_KEY)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Chance that each document is toxic. Every fifth document is held out from training."""
    docs, out = _table(spark, base, "documents").select("doc_id", "text"), held_out("doc_id", 5, 0)
    model = fit_toxicity(docs, _table(spark, base, "labels").where(~out))
    return score_toxicity(docs, model).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Chance that each document is of good quality. Every third document is held out from training."""
    docs, out = _table(spark, base, "documents").select("doc_id", "text"), held_out("doc_id", 3, 1)
    model = fit_quality(docs, _table(spark, base, "labels").where(~out))
    return score_quality(docs, model).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of each document. Every fifth document is held out from training."""
    docs, out = _table(spark, base, "documents").select("doc_id", "text", "lang"), held_out("doc_id", 5, 0)
    model = fit_languages(docs.where(~out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents joined by links between texts that share 85 % of their four-word shingles."""
    return link_similar(_table(spark, base, "documents"), shingle_words=4, percent=85)


def documents_without_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every text with surrogates for personal data, and what was replaced."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document under a SentencePiece vocabulary, by default the one in the folder TOKENIZER_DIR."""
    pieces = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(_table(spark, base, "documents").select("doc_id", "text"), pieces).select("doc_id", "n_tokens")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items inside documents, with their place and similarity."""
    found = find_leaks(_table(spark, base, "documents").select("doc_id", "text"), _table(spark, base, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, beside its source's size and target."""
    docs = _table(spark, base, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document has and loses to lines found in ten documents or more, and the digest of what is left."""
    done = drop_repeated_lines(_table(spark, base, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
