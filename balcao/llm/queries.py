"""Run the corpus operators on a directory of Parquet tables, each as `query(spark, location)`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `pages` (page_id, url, html). Queries return digests in place of
large outputs, which is enough to compare two runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, crc32, expr, sha2, size

from balcao.llm import bpe
from balcao.llm.boilerplate import remove_boilerplate
from balcao.llm.columns import assign_fold
from balcao.llm.decontamination import find_contamination
from balcao.llm.html_extraction import extract_main_text
from balcao.llm.language_model import score_documents
from balcao.llm.near_duplicates import cluster_near_duplicates
from balcao.llm.quality_classifier import fit_quality_model, score_quality
from balcao.llm.quality_rules import evaluate_document_quality
from balcao.llm.token_files import read_documents, write_token_files
from balcao.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from balcao.sources.scratch import new_scratch_dir

END_OF_DOCUMENT = 2

SITE_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the named Parquet table from `location`."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    return bpe.round_trip(read_table(spark, location, "documents")).select(
        "doc_id",
        expr("length(token_bytes) DIV 4").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item IDs."""
    docs, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, location, "documents"), output_dir, END_OF_DOCUMENT
    )
    return read_documents(spark, output_dir, packed=True).select(
        "doc_id",
        "start",
        expr("length(token_bytes) DIV 4").alias("n_tokens"),
        crc32("token_bytes").alias("ids_crc32"),
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return document log10 probabilities from a trigram model trained on 6/7 of the corpus."""
    held_out = assign_fold(7) == 2
    scores_df = score_documents(
        read_table(spark, location, "documents"), train=~held_out
    )
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and return the matching rule and terms."""
    classified_df = classify_urls(read_table(spark, location, "pages"), SITE_RULES)
    return classified_df.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        *(
            array_join(column, ",").alias(column)
            for column in ("strict_terms", "soft_terms")
        ),
        "soft_weight",
    )


def site_line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Remove boilerplate lines that repeat in more than 1% of a source's documents."""
    cleaned_df = remove_boilerplate(read_table(spark, location, "documents"))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_removed")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    held_out = assign_fold(5) == 0
    docs = read_table(spark, location, "documents")
    model = fit_quality_model(
        docs, read_table(spark, location, "labels").filter(~held_out)
    )
    scores_df = score_quality(docs, model)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its minimum document ID."""
    return cluster_near_duplicates(read_table(spark, location, "documents"))


def quality_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Flag documents that fail the base rules or are outliers for their language and source."""
    return evaluate_document_quality(read_table(spark, location, "documents"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Extract the main text from each page."""
    extracted_df = extract_main_text(read_table(spark, location, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
