"""Topic modelling of text files, using latent Dirichlet allocation on per-file word counts.

No words are filtered out. Feature hashing maps them to a fixed number of buckets, so the model's
size does not depend on the vocabulary. Inverse document frequency (IDF) weighting keeps common
words from dominating the topics.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallymart.models.features import sparse_vector
from tallymart.operators.joins import splittable_join
from tallymart.operators.ranking import get_top_n_per_group
from tallymart.operators.terms import terms
from tallymart.sources.scratch import checkpoint_dataframe, staged
from tallymart.sources.tables import create_empty_dataframe

TOPIC_MIXES = {
    "file_path": "string",
    "topic": "int",
    "share": "double",
    "leading_words": "array<string>",
}


def _build_vocabulary(
    term_freqs: DataFrame, num_files: int, num_features: int
) -> DataFrame:
    """Return each ``word`` with its feature ``index``, ``idf`` and corpus-wide ``weight``."""
    # Smoothing by 0.5 keeps the IDF positive for a word that appears in every file.
    idf = log((num_files + 1) / (count("*") + 0.5))
    words = term_freqs.groupBy("word").agg(
        idf.alias("idf"), (F.sum("tf") * idf).alias("weight")
    )
    return words.withColumn(
        "index", pmod(xxhash64("word"), lit(num_features)).cast("int")
    )


def _file_vectors(
    term_freqs: DataFrame, vocabulary: DataFrame, num_features: int
) -> DataFrame:
    """Return each file's hashed TF-IDF vector as ``features``."""
    return (
        splittable_join(term_freqs, vocabulary, "word")
        .groupBy("file_path", "index")
        .agg(F.sum(col("tf") * col("idf")).alias("value"))
        .groupBy("file_path")
        .agg(
            sparse_vector(num_features, collect_list(struct("index", "value"))).alias(
                "features"
            )
        )
        # Vectors are small but slow to train on, so base the partition count on cores, not size.
        .repartition(
            term_freqs.sparkSession.sparkContext.defaultParallelism, "file_path"
        )
        .sortWithinPartitions("file_path")
    )


def _top_topic_words(model: LDAModel, vocabulary: DataFrame, limit: int) -> DataFrame:
    """Return the top words of each ``topic`` as ``leading_words``.

    Words that collide in a hash bucket split its topic weight in proportion to their own weights.
    """
    matrix = model.topicsMatrix().toArray()
    topics_by_bucket = pa.table(
        {"index": np.arange(len(matrix)), "topics": matrix.tolist()}
    )
    buckets = vocabulary.groupBy("index").agg(F.sum("weight").alias("slot_weight"))
    buckets = buckets.join(
        vocabulary.sparkSession.createDataFrame(topics_by_bucket), "index"
    )
    topic_weights = posexplode("topics").alias("topic", "mass")
    word_topics = vocabulary.join(buckets, "index").select("*", topic_weights)
    score = col("mass") * col("weight") / col("slot_weight")
    top_words = get_top_n_per_group(
        word_topics, ["topic"], [score.desc(), col("word")], limit, "rank"
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("topic").agg(sorted_words.alias("leading_words"))


def fit_topics(
    lines: DataFrame,
    topics: int = 10,
    leading_words: int = 10,
    num_features: int = 1 << 16,
    epochs: int = 5,
    steps_per_epoch: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Fit LDA and return one row per file and topic, with the topic's ``share`` and top words.

    Files without words are omitted. A file's shares sum to 1. Words are counted before they are
    collected per file, so a file of any length becomes one vector of at most ``num_features``
    entries. Counts are log-scaled so that a very large file cannot dominate the fit. Training makes
    ``epochs`` passes over the corpus regardless of its size, sampling a new mini-batch each step.
    """
    grouped_terms = terms(lines).groupBy("file_path", "word")
    term_freqs = checkpoint_dataframe(
        grouped_terms.agg((1 + log(count("*"))).alias("tf"))
    )
    num_files = term_freqs.select("file_path").distinct().count()
    if not num_files:
        return create_empty_dataframe(lines.sparkSession, TOPIC_MIXES)
    vocabulary = staged(_build_vocabulary(term_freqs, num_files, num_features))
    vectors = checkpoint_dataframe(_file_vectors(term_freqs, vocabulary, num_features))

    # Fixed symmetric priors keep every topic in use; learned priors let a few topics dominate.
    model = LDA(
        k=topics,
        maxIter=epochs * steps_per_epoch,
        subsamplingRate=1 / steps_per_epoch,
        learningOffset=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        topicConcentration=0.5,
        seed=seed,
    ).fit(vectors)

    # Only one row per topic, the same for every file, so collect and inline them as literals.
    topic_rows = sorted(_top_topic_words(model, vocabulary, leading_words).collect())
    words_by_topic = array(*(lit(row.leading_words) for row in topic_rows))
    distribution = vector_to_array("topicDistribution")
    shares = model.transform(vectors).select(
        "file_path", posexplode(distribution).alias("topic", "share")
    )
    return shares.withColumn("leading_words", words_by_topic[col("topic")])
