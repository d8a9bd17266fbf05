"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    alignment,
    boilerplate,
    bpe,
    decontamination,
    language,
    licences,
    merkle,
    quality,
    simhash,
    toxicity,
    urls,
    warc,
    winnowing,
)
from tillsight.llm.documents import fold, read_corpus_table
from tillsight.llm.tokenizer_pair import TokenizerPair
from tillsight.operators.skew import find_hot_keys, salted_join
from tillsight.sources.storage import create_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
N_ABUSE_CLUSTERS = 2
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth are ``held_out`` of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = fold(5) == 0
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    overlap = decontamination.compute_benchmark_overlap(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after removing boilerplate lines repeated within its source."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return boilerplate.boilerplate_report(docs, host=F.col("source"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A quarter of the labels are ``held_out`` of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = fold(4) == 2
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    # Exclude source and language features to avoid bias for or against a whole site or language.
    size_bucket = F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + 1))
    model = quality.fit_quality_model(docs, labels, [size_bucket])
    return quality.score_quality(docs, model, [size_bucket]).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode(
        docs, load_word_tokenizer(tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowed hashes and their positions."""
    return winnowing.fingerprint_documents(
        read_corpus_table(spark, data_dir, "documents")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity and its type. A tenth of the labels are ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = fold(10) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    targets = {"toxic": F.col("toxic") == 1}
    chain = toxicity.fit_toxicity_chain(docs, labels, targets, n_kinds=N_ABUSE_CLUSTERS)
    return toxicity.score_toxicity(docs, chain).withColumn("held_out", held_out)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to its path template.

    Pages are joined to document labels, where available, using the last number in the URL path as
    ``doc_id``. A page is unwanted if that document is toxic or low quality.
    """
    path_id = F.regexp_extract(urls.url_path(F.col("url")), r"/([0-9]++)[^0-9]*+\z", 1)
    doc_id = path_id.try_cast("long")
    pages = read_corpus_table(spark, data_dir, "pages").withColumn("doc_id", doc_id)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    )
    hot_keys = find_hot_keys(pages.groupBy("doc_id").count(), ["doc_id"])
    labelled = salted_join(
        pages, labels, ["doc_id"], hot_keys, ["page_id", "url"], "left"
    )
    return urls.classify_urls(labelled, F.col("unwanted"), URL_RULES)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and their positions."""
    return licences.scan_licences(read_corpus_table(spark, data_dir, "documents"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each payload and record.

    Without ``archive_dir``, the archives are kept in shared storage until the application ends.
    """
    output_dir = archive_dir or f"{create_scratch_dir(spark)}/archives"
    warc.write_archives(read_corpus_table(spark, data_dir, "pages", "html"), output_dir)
    payload_metrics = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    captures = warc.resolve_revisits(
        warc.read_records(spark, output_dir), **payload_metrics
    )
    return captures.select("page_id", *payload_metrics, "record_type", "refers_to")


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers' output per document and report how frequent its alignment links are."""
    docs = read_corpus_table(spark, data_dir, "documents")
    aligned = alignment.align_tokens(
        docs, load_tokenizer_pair(tokenizer_dir), ("notation", "pairs")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("notation", 256)).otherwise("")
    with_frequencies = alignment.add_link_frequencies(
        aligned.withColumn("groups_sha256", digest).drop("notation")
    )
    return with_frequencies.select(
        "doc_id", *alignment.COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def vocabulary_mapping(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the overlapping token id pairs of two tokenizers, with their document counts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    aligned = alignment.align_tokens(
        docs, load_tokenizer_pair(tokenizer_dir), ("pairs",)
    )
    return alignment.count_token_pairs(aligned)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of the corpus and an inclusion proof for each document."""
    return merkle.build_manifest(read_corpus_table(spark, data_dir, "documents"))


def revision_report(docs: DataFrame) -> DataFrame:
    """Return the manifest digests and whether each document's ``revised_text`` verifies."""
    audited = merkle.audit_revisions(docs, {"text": F.col("revised_text")})
    proof = merkle.proof_digest(F.col("proof")).alias("proof_sha256")
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> bpe.WordBpeTokenizer:
    """Load the word BPE tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.WordBpeTokenizer(_get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def load_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the two tokenizers to align from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    paths = (
        _get_tokenizer_path(filename, tokenizer_dir)
        for filename in ALIGNED_TOKENIZER_FILES
    )
    return TokenizerPair(*paths)


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(f"name the folder of {filename}, or set TOKENIZER_DIR to it")
    return os.path.join(base_dir, filename)
