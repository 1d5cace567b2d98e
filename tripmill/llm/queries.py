"""Queries that run each operator on a full ``documents`` or ``pages`` table, with one row per document or page."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.decontamination import find_contamination
from tripmill.llm.documents import constant_rows, sanitized_text, extract_words
from tripmill.llm.jaccard import jaccard_join
from tripmill.llm.licence_model import UNKNOWN
from tripmill.llm.licence_scan import scan_licences
from tripmill.llm.line_dedup import remove_repeated_lines
from tripmill.llm.mixing import assign_round_robin_weights, plan_mix
from tripmill.llm.quality import evaluate_quality
from tripmill.llm.secret_scan import BASE_DETECTORS, DETECTORS, scan_secrets
from tripmill.llm.substring_dedup import remove_repeated_passages
from tripmill.llm.token_store import read_token_store, write_token_store
from tripmill.llm.url_filter import filter_urls, pattern_rules, site_rules
from tripmill.scratch import scratch_path
from tripmill.sources.tables import read_table

# The crawl's site policy, as (host, path, action) rules.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# URL patterns to block on other sites: gambling, drug and adult spam, advertising hosts, and non-content pages.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
    "||adult^",
    "||spam^",
    "||ads^",
    "||adserver^",
    "||tracker^",
    "/wp-login.php",
    "/cart/*checkout^",
    "^sessionid=",
    ".exe|",
)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate three-line windows removed, and its removed line count."""
    deduplicated_docs = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_docs.select("doc_id", "n_lines", "n_removed_lines", "text")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics, whether it is kept, and its Mahalanobis distance from its cohort."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "cohort",
        F.round("distance", 4).alias("distance"),
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's offset and checksum."""
    return stored_token_checksums(read_table(spark, data_dir, "documents"))


def stored_token_checksums(
    docs: DataFrame, store_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store with the byte-level 50k tokenizer, and return its index with the CRC-32 of the stored ids.

    The store defaults to the application's scratch directory, and the tokenizer directory to ``TOKENIZER_DIR``.
    """
    store_dir = store_dir or scratch_path(docs.sparkSession, "tokens")
    write_token_store(
        docs,
        store_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )
    stored_tokens = read_token_store(docs.sparkSession, store_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and ``kind:start:end`` spans, treating its source as the owner."""
    docs = read_table(spark, data_dir, "documents")
    detector_rank = F.array_position(
        F.lit([detector.kind for detector in DETECTORS]), F.col("kind")
    ).alias("rank")
    finding_struct = F.struct(
        "start",
        detector_rank,
        "kind",
        "verdict",
        F.concat_ws(":", "kind", "start", "end").alias("span"),
    )
    base_findings = F.filter(
        "found", lambda finding: finding["rank"] <= len(BASE_DETECTORS)
    )

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("found", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    return _collect_findings_by_document(
        docs, scan_secrets(docs), finding_struct
    ).select(
        "doc_id",
        *[count_findings("kind", detector.kind) for detector in BASE_DETECTORS],
        F.sha2(F.array_join(base_findings["span"], ","), 256).alias("base_sha256"),
        F.array_join("found.span", ",").alias("spans"),
        *[
            count_findings("verdict", verdict)
            for verdict in ("live", "shared", "example", "placeholder")
        ],
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards, using round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(docs, assign_round_robin_weights(docs))
    draws_by_doc = mix.draws.groupBy("doc_id").agg(
        F.sum("words").alias("taken"),
        F.sort_array(F.collect_list("shard")).alias("shards"),
    )
    return mix.sizes.join(draws_by_doc, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
        F.coalesce("shards", F.array()).alias("shards"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely confirmed licence family (or ``unknown``) and all its confirmed families."""
    docs = read_table(spark, data_dir, "documents")
    notice_struct = F.struct("probability", "family", "similarity", "confirmed")
    confirmed_notices = F.filter("found", lambda notice: notice["confirmed"])
    best_match = F.array_max(confirmed_notices)
    return _collect_findings_by_document(
        docs, scan_licences(docs), notice_struct
    ).select(
        "doc_id",
        F.coalesce(best_match["family"], F.lit(UNKNOWN)).alias("family"),
        F.round(best_match["probability"], 3).alias("probability"),
        best_match["similarity"].alias("similarity"),
        F.array_sort(F.array_distinct(confirmed_notices["family"])).alias("families"),
        (F.size("found") - F.size(confirmed_notices))
        .cast("bigint")
        .alias("n_unconfirmed"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the words kept."""
    deduplicated_docs = remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    digest = F.sha2(F.array_join(extract_words(sanitized_text()), " "), 256).alias(
        "kept_sha256"
    )
    return deduplicated_docs.select("doc_id", "n_words", "n_removed", digest)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict with its ``rule`` from ``SITE_RULES``, or else ``pattern`` from ``BLOCKED_PATTERNS``."""
    sites = constant_rows(spark, SITE_RULES, "host string, path string, action string")
    patterns = constant_rows(
        spark,
        [(blocked_pattern, "block") for blocked_pattern in BLOCKED_PATTERNS],
        "pattern string, action string",
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_pages = filter_urls(
        pages, site_rules(sites).union(pattern_rules(patterns))
    )
    site_rule, pattern_rule = (
        F.when(F.col("rule_kind") == kind, F.col("rule"))
        for kind in ("site", "pattern")
    )
    return classified_pages.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern_rule.alias("pattern"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and degree, at Jaccard threshold 0.75 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document leaks ``benchmark`` items, how many, and the item with the highest coverage."""
    docs = read_table(spark, data_dir, "documents")
    matches = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    top_item_id = F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"].alias(
        "item_id"
    )
    summary = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("coverage").alias("coverage"), top_item_id
    )
    contamination_by_doc = (
        _document_ids(docs)
        .join(summary, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return contamination_by_doc.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "coverage",
        "item_id",
    )


def _document_ids(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct()


def _collect_findings_by_document(
    docs: DataFrame, findings: DataFrame, finding_struct: Column
) -> DataFrame:
    """Return each ``doc_id`` with its findings collected into a sorted, possibly empty ``found`` array."""
    findings_by_doc = findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(finding_struct)).alias("found")
    )
    return (
        _document_ids(docs)
        .join(findings_by_doc, "doc_id", "left")
        .withColumn("found", F.coalesce("found", F.array()))
    )
