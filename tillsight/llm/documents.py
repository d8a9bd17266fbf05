"""Corpus table reader and column expressions shared by several operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.schemas import require_columns

CORPUS_TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``, raising an error if a required column is missing."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return require_columns(df, (*CORPUS_TABLES[table], *extra_columns))


def document_key() -> Column:
    """Return a compact, non-null key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def fold(n_folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of ``doc_id`` as a string; null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only. ASCII-only text uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)
