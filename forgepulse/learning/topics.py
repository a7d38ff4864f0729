"""Topic modelling of repository descriptions with latent Dirichlet allocation (LDA)."""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.config import DEFAULT_TOP_K
from forgepulse.functions.aggregates import collect_ordered_list
from forgepulse.functions.text import tokenize_description
from forgepulse.operators.ranking import first_per_key
from forgepulse.workspace import materialize

# The model is a topics-by-features matrix. Every word, however rare, is hashed to a feature.
NUM_HASH_FEATURES = 2**16


def description_topics(
    repos: DataFrame, k: int = 12, iterations: int = 20, seed: int = 1
) -> DataFrame:
    """Fit ``k`` topics and return each topic's top words and its weight per language.

    ``repos`` must have one row per repository. ``topic_share`` is the topic's mean weight across
    a language's descriptions and sums to 1 per language. ``repo_count`` is the number of
    repositories in which the topic is dominant. Repositories with no words left after stop word
    removal are reported in a separate row with a null topic.

    Every iteration samples from the full set of deduplicated word sets, so that a template copied
    into thousands of repositories does not become its own topic.
    """
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    words = F.sort_array(
        F.array_except(tokenize_description("description"), stop_words)
    ).alias("words")
    # Inference costs far more per byte than AQE assumes when it coalesces partitions.
    num_partitions = int(repos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = materialize(
        repos.groupBy("language", words).count().repartition(num_partitions, "words")
    )
    non_empty_docs = docs.where(F.size("words") > 0)
    corpus = materialize(
        non_empty_docs.select("words").repartition(num_partitions, "words").distinct()
    )

    totals = docs.where(F.size("words") == 0).select(
        F.lit(None).cast("bigint").alias("topic_id"),
        F.lit(None).cast("string").alias("main_words"),
        "language",
        F.col("count").alias("repo_count"),
        F.col("count").cast("double").alias("weight"),
    )
    if not corpus.isEmpty():
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        lda = LDA(
            k=k, maxIter=iterations, subsamplingRate=1.0, learningOffset=1.0, seed=seed
        )
        model = lda.fit(hashing_tf.transform(corpus))
        doc_topics = model.transform(hashing_tf.transform(non_empty_docs)).select(
            "language", "count", vector_to_array("topicDistribution").alias("weights")
        )
        topic_totals = _sum_topic_weights(materialize(doc_topics)).join(
            _get_top_topic_words(model, hashing_tf, corpus), "topic_id", "left"
        )
        totals = totals.unionByName(topic_totals)
    share = F.col("weight") / F.sum("repo_count").over(Window.partitionBy("language"))
    return totals.withColumn("topic_share", share).drop("weight")


def _get_top_topic_words(
    model: LDAModel, hashing_tf: HashingTF, corpus: DataFrame
) -> DataFrame:
    """Return each topic's top features, mapping each to the most frequent word hashed to it."""
    word_counts = (
        corpus.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    vectors = hashing_tf.transform(word_counts.withColumn("words", F.array("word")))
    hashed_words = vectors.select(
        "word", "count", F.unwrap_udt("features")["indices"][0].alias("feature")
    )
    feature_words = first_per_key(hashed_words, ["feature"], [F.desc("count"), "word"])
    top_features = model.describeTopics(DEFAULT_TOP_K).select(
        F.col("topic").alias("topic_id"),
        F.posexplode("termIndices").alias("place", "feature"),
    )
    top_words = F.array_join(collect_ordered_list(F.col("word"), ["place"]), " ").alias(
        "main_words"
    )
    return (
        top_features.join(feature_words, "feature").groupBy("topic_id").agg(top_words)
    )


def _sum_topic_weights(doc_topics: DataFrame) -> DataFrame:
    """Sum topic ``weights`` by topic and language, weighting rows by their repository ``count``."""
    top_topic = (F.array_position("weights", F.array_max("weights")) - 1).alias(
        "strongest"
    )
    repo_count = F.col("count")
    is_top_topic = F.col("topic_id") == F.col("strongest")
    return (
        doc_topics.select(
            "*", top_topic, F.posexplode("weights").alias("topic_id", "weight")
        )
        .groupBy("topic_id", "language")
        .agg(
            F.sum(repo_count * is_top_topic.cast("int")).alias("repo_count"),
            F.sum(repo_count * F.col("weight")).alias("weight"),
        )
    )
