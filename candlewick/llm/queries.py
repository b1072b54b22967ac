"""The jobs of this subpackage over an input folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import spans
from candlewick.llm.decontamination import benchmark_leaks
from candlewick.llm.fingerprints import compare_with_edits
from candlewick.llm.language_id import predict_languages, train_language_model
from candlewick.llm.line_dedup import dedup_lines
from candlewick.llm.near_duplicates import near_duplicates
from candlewick.llm.packing import pack_documents
from candlewick.llm.personal_data import KINDS, personal_data
from candlewick.llm.quality_model import quality_features, score_quality, train_quality_model
from candlewick.llm.quality_rules import quality_rules
from candlewick.llm.resampling import resample
from candlewick.llm.secret_scan import secret_findings
from candlewick.llm.source_audit import source_divergence
from candlewick.llm.staging import Staging
from candlewick.llm.token_counts import token_counts
from candlewick.session import dataset_key, work_path

BASE_SECRETS = ("assign", "access", "hex")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder of tokenizer definitions that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of all documents that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def _digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    findings = F.col("findings")
    return found.select(
        "doc_id",
        *(spans.count_of(findings, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.written(spans.of_kinds(findings, kinds)), 256).alias("base_sha256"),
        spans.written(findings).alias("spans"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents; a later run over the same folder scans new texts only."""
    ledger = work_path(spark, "secret-ledger", dataset_key(data_dir))
    return _digest(secret_findings(_table(spark, data_dir, "documents"), ledger), BASE_SECRETS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents by a model that learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    found = predict_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents by a model that learned from the labels of four fifths of them."""
    features = quality_features(_table(spark, data_dir, "documents"))
    features = Staging(spark, "quality-model").keep(features, "features")
    model = train_quality_model(features.where(~held_out()), _table(spark, data_dir, "labels"))
    return score_quality(features, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by 4-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that the corpus has elsewhere."""
    return dedup_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "n_removed")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts of all documents."""
    return token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return _digest(personal_data(_table(spark, data_dir, "documents")), KINDS)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers and names."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality_rules(_table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn for words that the benchmark texts use more than others."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), longest=1)


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabularies of a language's sources differ from each other and from the whole language."""
    return source_divergence(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near they are to an edited and to another text."""
    return compare_with_edits(_table(spark, data_dir, "documents"))
