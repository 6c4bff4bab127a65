"""Predefined jobs over a directory of corpus tables, each stored as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.masking import SECRET_CONFIG_KEY
from ordermill.llm.chat import ChatTemplate, format_turn_log
from ordermill.llm.chat_audit import compute_chat_digests
from ordermill.llm.decontamination import measure_contamination
from ordermill.llm.language_model import (
    count_words,
    encode_texts,
    score_texts,
    train_network,
)
from ordermill.llm.minhash import MinHash
from ordermill.llm.mixing import mix_sources
from ordermill.llm.near_duplicates import group_near_duplicates
from ordermill.llm.quality_classifier import QualityNetwork, fit_network, score_quality
from ordermill.llm.quality_rules import COUNT_COLUMNS, apply_rules, learn_rules
from ordermill.llm.repeats import remove_duplicate_substrings
from ordermill.llm.surrogates import replace_personal_data
from ordermill.llm.text import assign_fold, null_to_empty
from ordermill.llm.url_filters import ALLOW, BLOCK, SiteRule, classify_urls
from ordermill.operators.sizes import repartition_for_parallelism

SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_network(documents: DataFrame, data_dir: str) -> QualityNetwork:
    """Train the quality network on the labels in ``data_dir``, holding out fold 0 of 5."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_network(documents, labels.filter(assign_fold("doc_id", 5) != 0))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        repartition_for_parallelism(documents, "doc_id"),
        train_quality_network(documents, data_dir),
    )
    return scored.select(
        "doc_id",
        (assign_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        "predicted",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and summarize the matching items."""
    report = measure_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training set, upsampling small sources and downsampling large ones."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents = read_table(spark, data_dir, "documents")
    rules = learn_rules(documents, read_table(spark, data_dir, "labels"))
    evaluated = apply_rules(repartition_for_parallelism(documents, "doc_id"), rules)
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and summarize the result for each document."""
    n_bytes = F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", n_bytes
    )
    return remove_duplicate_substrings(documents).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a unigram baseline and the neural model, holding out fold 2 of 7."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = assign_fold("doc_id", 7).eqNullSafe(2)
    vocabulary = count_words(documents.filter(~is_held_out))
    encoded = encode_texts(documents, vocabulary)
    network = train_network(encoded.filter(~is_held_out), vocabulary)
    return score_texts(encoded, vocabulary, network).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking texts that share 80% of their word bigrams."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(width=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data with surrogates, using the secret in ``SECRET_CONFIG_KEY`` if set."""
    pseudonymized = replace_personal_data(
        _read_documents(spark, data_dir), spark.conf.get(SECRET_CONFIG_KEY, None)
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("replaced.kind")), ",").alias(
            "kinds"
        ),
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the default glob blocklist."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "glob")


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format a turn log and compute digests from the output alone to verify the texts and mask."""
    return compute_chat_digests(format_turn_log(turns, template), template).drop(
        "branch"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    ).select("doc_id", "text")
