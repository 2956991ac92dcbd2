"""Classifiers that impute missing product groups and age bands in the master tables.

Labelled rows are split deterministically into ``train`` and ``test``, so the output can be used to
measure accuracy on held-out data. The remaining rows are marked ``unlabelled``.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    struct,
    transform,
    when,
)

from tallymart.functions.customers import age_band
from tallymart.functions.text import UNICODE_ALPHABET, words
from tallymart.models.features import check_group_count, group_profiles, sparse_vector
from tallymart.sources.scratch import checkpoint_dataframe
from tallymart.sources.tables import RetailData

_IS_TRAIN = "data_split = 'train'"

# Number of hash buckets per text column, which bounds the model size.
_NUM_HASH_FEATURES = 1 << 15


def _assign_data_split(label: Column, is_test: Column) -> Column:
    return when(label.isNull(), "unlabelled").when(is_test, "test").otherwise("train")


def _classify(
    df: DataFrame, label_col: str, smoothing: float, balanced: bool
) -> DataFrame:
    """Fit naive Bayes on the training rows' ``features`` and add a ``predicted`` column.

    ``balanced`` weights all classes equally, regardless of size. Predictions are null if there are
    no training rows.
    """
    train_df = df.filter(_IS_TRAIN)
    class_counts = dict(sorted(train_df.groupBy(label_col).count().collect()))
    if len(class_counts) < 2:
        return df.withColumn(
            "predicted", lit(next(iter(class_counts), None)).cast("string")
        )
    classes = lit(list(class_counts))
    index = (array_position(classes, col(label_col)) - 1).cast("int")
    mean_count = sum(class_counts.values()) / len(class_counts)
    weights = lit(
        [mean_count / count if balanced else 1.0 for count in class_counts.values()]
    )
    examples = train_df.select(
        "features", index.alias("label"), weights[index].alias("weight")
    )
    model = NaiveBayes(smoothing=smoothing, weightCol="weight").fit(examples)
    return model.transform(df).withColumn(
        "predicted", classes[col("prediction").cast("int")]
    )


def predict_product_groups(articles: DataFrame) -> DataFrame:
    """Predict each article's product group from the words in its name and description.

    The two fields are normalized separately, so a long description cannot outweigh the name.
    Splitting on product code keeps all colour variants of a product in the same split.
    """
    check_group_count(articles)
    text_cols = ("prod_name", "detail_desc")
    group = col("product_group_name")
    df = checkpoint_dataframe(
        articles.fillna("", list(text_cols)).select(
            "article_id",
            _assign_data_split(group, col("product_code") % 5 == 0).alias("data_split"),
            group,
            *(words(col(name), UNICODE_ALPHABET).alias(name) for name in text_cols),
        )
    )
    for name in text_cols:
        hashing_tf = HashingTF(
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
            inputCol=name,
            outputCol=f"{name}_words",
        )
        normalizer = Normalizer(
            p=1.0, inputCol=f"{name}_words", outputCol=f"{name}_shares"
        )
        df = normalizer.transform(hashing_tf.transform(df))
    assembler = VectorAssembler(
        inputCols=[f"{name}_shares" for name in text_cols], outputCol="features"
    )
    predictions = _classify(
        assembler.transform(df), "product_group_name", 0.01, balanced=False
    )
    return predictions.select(
        "article_id", "data_split", group, col("predicted").alias("predicted_group")
    )


def predict_age_bands(data: RetailData) -> DataFrame:
    """Predict the age band of each known customer with a purchase from their product group shares.

    The three bands are weighted equally in training to compensate for class imbalance.
    """
    check_group_count(data.articles)
    age = col("age")
    labelled = data.customers.select(
        "customer_id",
        _assign_data_split(age, col("customer_id").rlike(r"[012]\z")).alias(
            "data_split"
        ),
        when(age.isNotNull(), age_band(age)).alias("known_band"),
    )
    groups = data.articles.select("product_group_name").dropna().distinct().collect()
    names = lit(sorted(row.product_group_name for row in groups)).cast("array<string>")
    entries = transform(
        "profile",
        lambda entry: struct(
            array_position(names, entry["group"]).alias("index"),
            entry["share"].alias("value"),
        ),
    )
    buyers = labelled.join(group_profiles(data.purchases, data.articles), "customer_id")
    features_df = checkpoint_dataframe(
        buyers.select(
            *labelled.columns, sparse_vector(len(groups) + 1, entries).alias("features")
        )
    )
    predictions = _classify(features_df, "known_band", 1.0, balanced=True)
    # Without training data, fall back to the band that the marts use for an unknown age.
    band = coalesce("predicted", age_band(lit(None).cast("int")))
    return predictions.select(*labelled.columns, band.alias("predicted_band"))
