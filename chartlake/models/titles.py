"""Category classification and topic modelling on video titles."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.measures import latest_known
from chartlake.functions.text import words
from chartlake.models.outcome import TrainingResult
from chartlake.operators.batches import number_batches
from chartlake.operators.ranking import top_per_group
from chartlake.sources.scratch import materialize, materialize_with_metrics

# Number of hash buckets. Feature hashing bounds the model size without dropping any words.
NUM_FEATURES = 1 << 18
# Sentinel token for titles with no words, so every title has a feature. Never matches a real word.
_NO_WORDS = "(no words)"


def classify_category(
    silver: DataFrame, holdout_from: str, features: int = NUM_FEATURES
) -> TrainingResult:
    """Predict categories from titles alone, using naive Bayes.

    Trains on categorised videos first seen before ``holdout_from`` and predicts for all others.
    ``accuracy`` is measured on the holdout videos that have a category.
    """
    videos = silver.groupBy("video_id").agg(
        latest_known("video_title"),
        latest_known("category_id"),
        F.min("_batch_date").alias("debut"),
    )
    is_training = F.isnotnull("category_id") & (F.col("debut") < holdout_from)
    hashes = _hash_words(_tokenize_title(), features)
    videos, metrics = materialize_with_metrics(
        videos.select(
            "video_id", "category_id", hashes, is_training.alias("is_example")
        ),
        examples=F.count_if("is_example"),
    )
    training = videos.filter("is_example")
    holdout = videos.filter(~F.col("is_example"))
    if not metrics["examples"]:
        null_prediction = F.lit(None).cast("string").alias("predicted_category")
        return TrainingResult(
            holdout.select("video_id", "category_id", null_prediction)
        )

    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(training)
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_category")
    stages = [
        _build_count_vectorizer(features),
        _build_naive_bayes(),
        decoder.setLabels(indexer.labels),
    ]
    model = Pipeline(stages=stages).fit(indexer.transform(training))
    predictions = model.transform(holdout).select(
        "video_id", "category_id", "predicted_category"
    )
    is_correct = (F.col("category_id") == F.col("predicted_category")).cast("int")
    return TrainingResult(
        predictions, {"accuracy": predictions.agg(F.avg(is_correct)).first()[0]}, model
    )


def compute_title_topics(
    silver: DataFrame, topics: int = 12, iterations: int = 12
) -> DataFrame:
    """Compute the keywords, snapshot count and chart share for each date and topic.

    Titles are too short to mix topics, so each is assigned one. Snapshots whose title shares no
    word with another are reported under a null topic, so each date's shares sum to 1.
    ``share_change`` is the difference from the previous batch, or null for the first batch.
    """
    # Deduplicate titles across videos and dates so each distinct title is one document.
    titles = materialize(
        silver.groupBy("video_title", "_batch_date")
        .agg(F.count("*").alias("snapshots"))
        .groupBy("video_title")
        .agg(F.collect_list(F.struct("_batch_date", "snapshots")).alias("dates"))
        .select(words("video_title").alias("words"), "dates")
    )
    topic_counts = materialize(
        assign_topics(titles, topics, iterations)
        .select("topic", "keywords", F.inline("dates"))
        .groupBy("_batch_date", "topic", "keywords")
        .agg(F.sum("snapshots").alias("snapshots"))
    )
    share = F.col("snapshots") / F.sum("snapshots").over(
        Window.partitionBy("_batch_date")
    )
    prev_batch_window = (
        Window.partitionBy("topic").orderBy("batch_no").rangeBetween(-1, -1)
    )
    share_change = F.col("share") - F.zeroifnull(F.sum("share").over(prev_batch_window))
    return (
        number_batches(topic_counts)
        .withColumn("share", share)
        .withColumn("share_change", F.when(F.col("batch_no") > 1, share_change))
        .drop("batch_no")
    )


def assign_topics(
    documents: DataFrame, topics: int, iterations: int, features: int = NUM_FEATURES
) -> DataFrame:
    """Fit a topic model on the ``words`` column and add ``topic`` and ``keywords`` to each row.

    Words unique to one row carry no similarity signal, so rows with no shared words get a null topic.
    """
    flagged, metrics = materialize_with_metrics(
        _mark_related(documents).select("*", _hash_words(F.col("words"), features)),
        related=F.count_if("related"),
    )
    null_topic_cols = {
        "topic": F.lit(None).cast("int"),
        "keywords": F.lit(None).cast("string"),
    }
    unrelated = (
        flagged.filter(~F.col("related"))
        .select(documents.columns)
        .withColumns(null_topic_cols)
    )
    if not metrics["related"]:
        return unrelated
    related = flagged.filter("related")
    vectorizer = (
        _build_count_vectorizer(features).setMinDF(2).setBinary(True).fit(related)
    )
    vectorized = materialize(vectorizer.transform(related))
    predictions = _fit_mixture(vectorized, topics, iterations).transform(vectorized)
    topic = F.col("prediction").cast("int").alias("topic")
    assignments = materialize(predictions.select(*documents.columns, topic))
    return unrelated.unionByName(
        assignments.join(F.broadcast(_extract_keywords(assignments)), "topic")
    )


def _mark_related(documents: DataFrame) -> DataFrame:
    """Add a ``related`` flag that is true if a row shares at least one word with another row."""
    indexed = materialize(documents.withColumn("row", F.monotonically_increasing_id()))
    singleton_counts = (
        indexed.select("row", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("rows"), F.min("row").alias("row"))
        .filter(F.col("rows") == 1)
        .groupBy("row")
        .agg(F.count("*").alias("own_words"))
    )
    has_shared_word = F.size(F.array_distinct("words")) > F.zeroifnull("own_words")
    joined = indexed.join(singleton_counts, "row", "left")
    return joined.select(*documents.columns, has_shared_word.alias("related"))


def _fit_mixture(documents: DataFrame, topics: int, iterations: int) -> NaiveBayesModel:
    """Fit a mixture of multinomials by expectation maximisation (Nigam et al., 2000).

    Each iteration fits naive Bayes to all documents, weighted by the previous model's topic
    posteriors. Initial weights are pseudo-random. Only aggregated word counts are shuffled.
    """
    estimator = _build_naive_bayes().setWeightCol("weight")
    # Draw initial weights from an exponential distribution. Hashing keeps retries deterministic.
    uniform = (F.pmod(F.xxhash64("words", "label"), F.lit(1000)) + 1) / 1001
    doc_topic_pairs = documents.withColumn(
        "label", F.explode(F.lit(list(range(topics))))
    )
    model = estimator.fit(
        doc_topic_pairs.withColumn("weight", -F.log(uniform) / topics)
    )
    for _ in range(iterations):
        posteriors = F.posexplode(vector_to_array(F.col("probability"))).alias(
            "label", "weight"
        )
        soft_assignments = model.transform(documents).select("features", posteriors)
        # Add an epsilon because a topic whose weights all underflow to 0 cannot be fitted.
        model = estimator.fit(
            soft_assignments.withColumn("weight", F.col("weight") + 1e-12)
        )
    return model


def _extract_keywords(assignments: DataFrame, num_keywords: int = 5) -> DataFrame:
    """Return each topic's most distinctive words relative to overall word frequencies."""
    topic_words = assignments.select(
        "topic", F.explode(F.array_distinct("words")).alias("word")
    )
    word_counts = materialize(
        topic_words.groupBy("topic", "word").agg(F.count("*").alias("uses"))
    )
    topic_totals = word_counts.groupBy("topic").agg(F.sum("uses").alias("topic_uses"))
    topic_freq = F.col("uses") / F.col("topic_uses")
    corpus_freq = (
        F.sum("uses").over(Window.partitionBy("word"))
        / word_counts.agg(F.sum("uses")).scalar()
    )
    lift = topic_freq * F.log(topic_freq / corpus_freq)
    scored = word_counts.join(F.broadcast(topic_totals), "topic").withColumn(
        "lift", lift
    )
    top_words = top_per_group(scored, ["topic"], [F.desc("lift"), "word"], num_keywords)
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("keywords")
    )


def _tokenize_title() -> Column:
    tokens = F.nullif(words("video_title"), F.array().cast("array<string>"))
    return F.coalesce(tokens, F.array(F.lit(_NO_WORDS)))


def _hash_words(tokens: Column, features: int) -> Column:
    hashes = F.transform(tokens, lambda word: F.pmod(F.xxhash64(word), features))
    return hashes.cast("array<string>").alias("hashes")


def _build_count_vectorizer(features: int) -> CountVectorizer:
    """Build a vectorizer sized for all hashes. It omits unseen ones, which would dilute the model."""
    return CountVectorizer(inputCol="hashes", outputCol="features", vocabSize=features)


def _build_naive_bayes() -> NaiveBayes:
    # Titles are short, so the default smoothing of 1 would dominate the word counts.
    return NaiveBayes(smoothing=0.3)
