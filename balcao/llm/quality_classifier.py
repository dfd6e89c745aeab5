"""Fit and apply an interpretable, rule-based quality classifier for filtering training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from balcao.llm.columns import unique_column_name
from balcao.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from balcao.llm.text_statistics import STATISTICS, text_statistics
from balcao.operators.joins import lookup


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts `quality` from `text` statistics, joining on `doc_id`.

    At most `max_examples` labelled documents are sampled by id hash, which bounds both the
    broadcast and the statistics collected to the driver. Null ids, labels other than 0 and 1, and
    labels with no matching document are ignored. Conflicting labels resolve to the minimum. With no
    training examples, every score is 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("quality")
    )
    matched_labels = lookup(
        deduped_labels, docs.select("doc_id"), "doc_id", "left_semi"
    )
    sort_keys = (xxhash64("doc_id"), "doc_id")
    sampled_labels = matched_labels.orderBy(*sort_keys).limit(max_examples)
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "quality", text_statistics(docs.sparkSession).alias("statistics")
        )
        .orderBy(*sort_keys, "statistics")
        .limit(max_examples)
        .select("quality", "statistics.*")
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, examples["quality"].to_numpy())


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if `score >= threshold`, else 0).

    Scores depend only on the full `text`, so duplicates get the same score. Null text is scored as
    empty text, whose statistics are all 0. No shuffle is required.
    """
    statistics_col = unique_column_name(docs, "statistics")
    return (
        docs.withColumn(statistics_col, text_statistics(docs.sparkSession))
        .withColumn("score", model.probability(col(statistics_col)))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .drop(statistics_col)
    )
