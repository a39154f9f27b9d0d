"""Unsupervised topic clustering of issue text."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuemill.functions.fields import field
from issuemill.functions.text import extract_words
from issuemill.learning.examples import NUM_HASHED_FEATURES, UNLIMITED_ITERATIONS
from issuemill.operators.groups import Groups, top_n_per_group
from issuemill.schemas import TEXT, nullable_struct
from issuemill.storage.scratch import materialize, scratch_folder
from issuemill.storage.tables import publish

NO_TOPIC = 0

# K-means often converges with two topics in one cluster, so fit this many per topic, then merge.
_EXTRA_CLUSTERS = 3
# K-means stops when no centroid moves by more than this cosine distance.
_TOLERANCE = 1e-3


def _compute_word_weights(documents: DataFrame) -> DataFrame:
    """Return each document's words (`word`) and their L2-normalized weights (`value`).

    Topical words are rare across the corpus but tend to repeat within a document, whereas
    boilerplate is common or appears only once. The weight is therefore the squared inverse document
    frequency times the probability of a repeat (Church, "Empirical Estimates of Adaptation", 2000).
    Words that occur in very few documents can link few of them, so they are down-weighted.
    """
    term_counts = documents.select(
        "issue_key", F.explode("words").alias("word")
    ).groupBy("issue_key", "word")
    term_counts = materialize(term_counts.count(), "word-uses")
    doc_freq = F.count("*")
    repeat_doc_freq = F.count_if(F.col("count") > 1)
    idf = F.log((documents.count() + 1) / doc_freq) * doc_freq / (doc_freq + 2)
    weight = idf * idf * (repeat_doc_freq + 0.1) / (doc_freq + 5)
    weights = term_counts.groupBy("word").agg(weight.alias("weight"))

    value = F.col("count") * F.col("weight")
    norm = F.sqrt(F.sum(value * value).over(Window.partitionBy("issue_key")))
    weighted = Groups.of(term_counts, ["word"], ["issue_key"]).join(
        term_counts, weights
    )
    return weighted.select("issue_key", "word", (value / norm).alias("value"))


def _build_hashed_vectors(word_weights: DataFrame) -> DataFrame:
    """Hash each document's weighted words into a sparse `features` vector."""
    buckets = word_weights.groupBy(
        "issue_key", F.pmod(F.hash("word"), NUM_HASHED_FEATURES).alias("index")
    )
    entries = F.sort_array(F.collect_list(F.struct("index", "value")))
    # Match the Parquet layout of a sparse vector, so it can be read back without a Python UDF.
    sparse_vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(NUM_HASHED_FEATURES).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    by_issue = buckets.agg(F.sum("value").alias("value")).groupBy("issue_key")
    spark = word_weights.sparkSession
    path = scratch_folder(word_weights.sparkSession, "vectors")
    by_issue.agg(sparse_vector.alias("features")).write.parquet(path)
    return spark.read.schema(
        nullable_struct(issue_key=TEXT, features=VectorUDT())
    ).parquet(path)


def _merge_closest_clusters(cluster_sums: np.ndarray, n_topics: int) -> list[list[int]]:
    """Greedily merge the pair of clusters with the smallest loss of fit until `n_topics` remain.

    Each cluster is given as the sum of its unit vectors.
    """
    groups = [[index] for index in range(len(cluster_sums))]
    gram = cluster_sums @ cluster_sums.T
    while len(groups) > n_topics:
        squared_norms = np.diag(gram)
        norm_sums = np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms))
        loss = norm_sums - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * gram
        )
        np.fill_diagonal(loss, np.inf)
        target, source = sorted(np.unravel_index(loss.argmin(), loss.shape))
        groups[target] += groups.pop(source)
        gram[target] += gram[source]
        gram[:, target] += gram[:, source]
        gram = np.delete(np.delete(gram, source, axis=0), source, axis=1)
    return groups


def _assign_topics(
    vectors: DataFrame, n_topics: int, seed: int
) -> tuple[DataFrame, int]:
    """Return each vector's `topic_no` and the number of k-means iterations."""
    if vectors.isEmpty():
        return vectors.select("issue_key", F.lit(NO_TOPIC).alias("topic_no")), 0
    kmeans = KMeans(
        k=_EXTRA_CLUSTERS * n_topics,
        distanceMeasure="cosine",
        maxIter=UNLIMITED_ITERATIONS,
        tol=_TOLERANCE,
        seed=seed,
    )
    model = kmeans.fit(vectors)
    centroids = np.array(model.clusterCenters())
    cluster_sums = (
        centroids * np.maximum(model.summary.clusterSizes[: len(centroids)], 1)[:, None]
    )
    groups = _merge_closest_clusters(cluster_sums, n_topics)

    cluster_to_topic = {
        cluster: topic for topic, group in enumerate(groups, 1) for cluster in group
    }
    topic_no = F.get(
        F.lit([cluster_to_topic[cluster] for cluster in sorted(cluster_to_topic)]),
        "prediction",
    )
    assignments = model.transform(vectors).select(
        "issue_key", topic_no.alias("topic_no")
    )
    return assignments, model.summary.numIter


def _top_topic_words(
    word_weights: DataFrame, topics: DataFrame, n_words: int
) -> DataFrame:
    """Return each topic's `topic_words`, where its centroid most exceeds the other topics' mean."""
    by_topic_word = word_weights.join(topics, "issue_key").groupBy("topic_no", "word")
    weight_sums = materialize(
        by_topic_word.agg(F.sum("value").alias("value")), "topic-words"
    )
    norms = weight_sums.groupBy("topic_no").agg(
        F.sqrt(F.sum(F.col("value") ** 2)).alias("length")
    )
    centroid = F.col("value") / F.col("length")
    others_mean = (F.sum(centroid).over(Window.partitionBy("word")) - centroid) / max(
        norms.count() - 1, 1
    )
    # The broadcast has one row per topic, and each word's window has at most one row per topic.
    margins = weight_sums.join(F.broadcast(norms), "topic_no").withColumn(
        "lead", centroid - others_mean
    )
    top_words = top_n_per_group(
        margins.filter("lead > 0"),
        ["topic_no"],
        [F.desc("lead"), "word"],
        n_words,
        "place",
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic_no").agg(
        F.array_join(ranked_words, ", ").alias("topic_words")
    )


def issue_topics(
    issues: DataFrame,
    n_topics: int = 24,
    n_words: int = 8,
    seed: int = 0,
    folder: str | None = None,
) -> DataFrame:
    """Return each issue's 1-based `topic_no`, with the topic's size and most distinctive words.

    Topics come from spherical k-means on all weighted words of the summary and description. Only
    issues without any words get topic 0. The input must have one row per key. If `folder` is given,
    the topic and iteration counts are published to its `evaluation` table.
    """
    words_col = extract_words(
        F.concat_ws("\n", field("summary"), field("description"))
    ).alias("words")
    documents = materialize(issues.select("issue_key", "project", words_col), "texts")
    word_weights = materialize(_compute_word_weights(documents), "weighted-words")
    assignments, n_iterations = _assign_topics(
        _build_hashed_vectors(word_weights), n_topics, seed
    )
    with_topics = (
        documents.drop("words")
        .join(assignments, "issue_key", "left")
        .fillna(NO_TOPIC, "topic_no")
    )
    topics = materialize(with_topics, "topics")
    if folder:
        topic_count = F.count_distinct(F.nullif("topic_no", F.lit(NO_TOPIC))).alias(
            "n_topics"
        )
        publish(
            topics.agg(topic_count, F.lit(n_iterations).alias("n_iterations")),
            folder,
            "evaluation",
        )

    # One row per topic, so at most `n_topics` + 1 rows are broadcast.
    sizes = topics.groupBy("topic_no").agg(F.count("*").alias("topic_size"))
    topic_summaries = sizes.join(
        _top_topic_words(word_weights, topics, n_words), "topic_no", "left"
    ).fillna("")
    return topics.join(F.broadcast(topic_summaries), "topic_no").select(
        *topics.columns, "topic_size", "topic_words"
    )
