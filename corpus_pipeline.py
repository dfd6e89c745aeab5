"""Turn raw documents into token ids in five `balcao.llm` stages, materializing each one's output.

Each stage takes the session, the previous stage's documents and the input table directory. All
but the last return exactly the columns of `documents`; extra columns are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from balcao.llm import bpe
from balcao.llm.boilerplate import remove_boilerplate
from balcao.llm.decontamination import find_contamination
from balcao.llm.near_duplicates import drop_near_duplicates
from balcao.llm.quality_classifier import fit_quality_model, score_quality
from balcao.llm.queries import read_table
from balcao.session import build_session
from balcao.sources.scratch import stash


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on `labels`. Keep all if there are no labels."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _as_documents(score_quality(docs, model).filter("predicted = 1"))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source. Documents are kept even if they become empty."""
    return _as_documents(remove_boilerplate(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Null text is treated as empty."""
    return drop_near_duplicates(_as_documents(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more `benchmark` overlap; strip matching passages from the rest."""
    flagged = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _as_documents(
        flagged.filter("NOT contaminated").withColumn("text", col("clean_text"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null or empty text yields no tokens."""
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return bpe.encode(docs).select("doc_id", "lang", "source", "token_ids", n_tokens)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_copy),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args(argv)
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


def _as_documents(df: DataFrame) -> DataFrame:
    """Project to the `documents` schema, recomputing `n_chars` from the current text."""
    n_chars = length("text").cast("long").alias("n_chars")
    return df.select("doc_id", "text", "lang", "source", n_chars)


if __name__ == "__main__":
    main()
