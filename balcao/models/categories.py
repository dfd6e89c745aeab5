"""Category predictions for new and uncategorised products."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    lower,
    trim,
)

from balcao.functions.text import words
from balcao.sources.scratch import checkpoint_rows

HASH_FEATURES = 2**15


def predict_categories(
    products: DataFrame, training_cutoff: date, hash_features: int = HASH_FEATURES
) -> DataFrame:
    """Return a `predicted_category` for every product outside the training set.

    The training set is the categorised products created before `training_cutoff`. The model is
    naive Bayes over hashed tokens, so its size grows with the number of categories, not products.
    """
    is_training = isnotnull("category") & (
        col("created_at").cast("date") < training_cutoff
    )
    tokenized = checkpoint_rows(
        products.filter("product_id IS NOT NULL").select(
            "product_id",
            "category",
            _tokens().alias("tokens"),
            coalesce(is_training, lit(False)).alias("settled"),
        )
    )
    hashing_tf = HashingTF(numFeatures=hash_features, binary=True, inputCol="tokens")
    features = hashing_tf.setOutputCol("features").transform(tokenized)
    training = features.filter("settled")
    to_predict = features.filter("NOT settled")
    if training.isEmpty():
        predictions = to_predict.withColumn(
            "predicted_category", lit(None).cast("string")
        )
    else:
        label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(
            training
        )
        # Smoothing is added per feature, so scale it to keep its total weight near a few products.
        model = NaiveBayes(smoothing=100 / hash_features).fit(
            label_indexer.transform(training)
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        )
        predictions = label_decoder.transform(model.transform(to_predict))
    return predictions.select("product_id", "category", "predicted_category")


def _tokens() -> Column:
    """Build tokens from the name's words, its first word (product type), brand and price bucket."""
    name_words = words(col("product_name"))
    prefixed_tokens = (
        concat(lit("first:"), get(name_words, 0)),
        concat(lit("brand:"), lower(trim("brand"))),
        concat(lit("price:"), floor(log2("current_price"))),
    )
    return concat(name_words, array_compact(array(*prefixed_tokens)))
