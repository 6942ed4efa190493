"""A chain of linear classifiers that scores texts for each category in sequence.

Each classifier is a logistic regression on a text's terms and the probabilities from the preceding
classifiers. Training uses out-of-fold predictions for those probabilities, so that a classifier
weights its predecessors by their performance on unseen texts.

Spark counts the terms in the labelled texts and selects, per fold, all terms predictive of a
category. The models are then fitted in memory. A fitted chain is a plain column expression.
"""

import zlib
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.constants import collection_literal
from chartlake.llm.columns import let, null_to_empty, hide_from_plan
from chartlake.llm.exact_copies import normalized_digest
from chartlake.llm.jaccard import find_near_duplicate_groups
from chartlake.llm.logistic import Examples, Logistic
from chartlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

TRAINING_ROWS = 30_000
FOLDS = 3
# Minimum log-likelihood ratio to select a term. Few terms in a million reach it by chance.
_MIN_TERM_SCORE = 6.0
# Terms are words and runs of other symbols, plus their prefixes as approximate stems.
_TERM_PATTERN = r"[\p{L}\p{M}]+|[^\s\p{L}\p{M}\p{N}]{2,}"
_STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class ClassifierChain:
    """One fitted classifier per category, in prediction order."""

    vocabulary: list[str]
    links: dict[str, Logistic]

    def probabilities(self, text: Column | str) -> Column:
        """Return a text's probability for each category, as an array in chain order."""
        models = collection_literal(
            [
                {
                    "bias": model.bias,
                    "terms": model.terms.tolist(),
                    "earlier": model.earlier.tolist(),
                }
                for model in self.links.values()
            ],
            "array<struct<bias: double, terms: array<double>, earlier: array<double>>>",
        )

        def predict_chain(term_indices: Column) -> Column:
            def predict(predictions: Column, model: Column) -> Column:
                term_scores = F.transform(
                    term_indices, lambda term: model["terms"][term]
                )
                chain_scores = F.zip_with(
                    predictions, model["earlier"], lambda p, weight: p * weight
                )
                contributions = F.concat(term_scores, chain_scores)
                margin = F.aggregate(
                    contributions, model["bias"], lambda acc, x: acc + x
                )
                return F.array_append(predictions, 1 / (1 + F.exp(-margin)))

            return F.aggregate(
                hide_from_plan(models), F.array().cast("array<double>"), predict
            )

        return let(
            _lookup_term_indices(_extract_terms(text), self.vocabulary), predict_chain
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id`` and ``p_<category>`` for each category.

        Each term selected during training counts once per text. A null or empty text has no terms
        and gets the same probabilities as a text with no selected terms. Rows are scored
        independently, so null and duplicate ids have no effect. Other columns are ignored. Empty
        input returns no rows.
        """
        scored = docs.select("doc_id", self.probabilities("text").alias("chances"))
        probability_cols = [
            F.col("chances")[i].alias(f"p_{name}") for i, name in enumerate(self.links)
        ]
        return scored.select("doc_id", *probability_cols)

    def reject(
        self, docs: DataFrame, category: str, threshold: float = 0.5
    ) -> DataFrame:
        """Keep rows, with all columns, whose ``category`` probability is at most ``threshold``."""
        return docs.filter(
            self.probabilities("text")[list(self.links).index(category)] <= threshold
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training_rows: int = TRAINING_ROWS,
    num_folds: int = FOLDS,
) -> ClassifierChain:
    """Fit a chain on at most ``training_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and a 0/1 column per category. A null label excludes the document from
    that category only. Labels with a null id or no matching document are ignored. Exact duplicates,
    ignoring whitespace, count once, and conflicting labels resolve to positive. Near-duplicates, as
    found by ``find_near_duplicate_groups``, count once if their labels match; otherwise they are
    kept, because the few words that differ are informative. With no training data, a classifier
    gives every text a probability near 0.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    with scratch_scope(docs.sparkSession):
        texts = materialize(
            _sample_labelled_texts(docs, labels, categories, training_rows)
        )
        sample = materialize(_build_training_examples(texts, num_folds))
        selected_terms = defaultdict(set)
        for category, held_out, term in _select_predictive_terms(
            sample, len(categories), num_folds
        ).collect():
            selected_terms[category, held_out].add(term)
        vocabulary = sorted(set().union(*selected_terms.values()))
        rows = sample.withColumn(
            "terms", _lookup_term_indices(F.col("terms"), vocabulary)
        ).collect()

    rows.sort(key=lambda row: row.digest)
    fold_ids = np.array([row.fold for row in rows], int)
    examples = Examples(
        row=np.fromiter((n for n, row in enumerate(rows) for _ in row.terms), np.int32),
        term=np.fromiter((term for row in rows for term in row.terms), np.int32),
        earlier=np.empty((len(rows), 0)),
    )
    models = {}
    for category_index, category in enumerate(categories):
        targets = np.array([row[f"label_{category_index}"] for row in rows], float)

        def fit_excluding_fold(held_out: int) -> Logistic:
            feature_mask = np.array(
                [
                    term in selected_terms[category_index, held_out]
                    for term in vocabulary
                ],
                bool,
            )
            return Logistic.fit(
                examples, np.where(fold_ids == held_out, np.nan, targets), feature_mask
            )

        models[category] = fit_excluding_fold(num_folds)
        if category != categories[-1]:
            fold_predictions = [
                fit_excluding_fold(held_out).predict(examples)
                for held_out in range(num_folds)
            ]
            examples = examples.with_earlier(
                np.stack(fold_predictions)[fold_ids, np.arange(len(fold_ids))]
            )
    return ClassifierChain(vocabulary, models)


def _extract_terms(text: Column | str) -> Column:
    def add_stems(words: Column) -> Column:
        stems = [
            F.transform(words, lambda word: word.substr(1, n)) for n in _STEM_LENGTHS
        ]
        return F.concat(words, *stems)

    tokens = F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(_TERM_PATTERN), 0)
    return let(F.array_distinct(tokens), add_stems)


def _lookup_term_indices(terms: Column, vocabulary: list[str]) -> Column:
    """Return the vocabulary index of each distinct term, dropping out-of-vocabulary terms."""
    # Spark searches arrays and maps linearly, so split the vocabulary into hash buckets.
    buckets = [{} for _ in range(len(vocabulary) + 1)]
    for index, term in enumerate(vocabulary):
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = index

    def lookup_terms(table: Column) -> Column:
        def get_index(term: Column) -> Column:
            bucket = (F.crc32(term.cast("binary")) % len(buckets)).cast("int")
            return F.try_element_at(table[bucket], term)

        return F.array_compact(F.array_distinct(F.transform(terms, get_index)))

    return let(
        hide_from_plan(collection_literal(buckets, "array<map<string, int>>")),
        lookup_terms,
    )


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample labelled texts for training, deduplicating those that differ only in whitespace."""
    label_cols = [f"label_{index}" for index in range(len(categories))]
    label_aggs = [F.max(name).alias(name) for name in label_cols]
    targets = labels.select(
        "doc_id", *[labels[name].cast("int") for name in categories]
    )
    targets = targets.toDF("doc_id", *label_cols).groupBy("doc_id").agg(*label_aggs)
    matched, metrics = materialize_with_metrics(
        targets.join(docs.select("doc_id"), "doc_id", "left_semi"), rows=F.count("*")
    )
    # Only the lowest hashes can be sampled, so filter to that range before sorting.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    sampled = (
        matched.filter(sample_key * metrics["rows"] <= 2 * max_rows + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    doc_texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    longest_text = F.max(F.struct(F.length("text"), "text"))["text"].alias("text")
    duplicate_groups = doc_texts.join(F.broadcast(sampled), "doc_id").groupBy(
        normalized_digest()
    )
    texts = duplicate_groups.agg(longest_text, *label_aggs)
    return texts.select(F.xxhash64("text").alias("digest"), "text", *label_cols)


def _build_training_examples(texts: DataFrame, num_folds: int) -> DataFrame:
    """Extract terms from one text per near-duplicate group and label set; assign folds by group."""
    label_cols = texts.drop("digest", "text").columns
    groups = find_near_duplicate_groups(
        texts.select(F.col("digest").alias("doc_id"), "text")
    )
    members = texts.join(groups.withColumnRenamed("doc_id", "digest"), "digest")
    representatives = members.groupBy("component_id", *label_cols).agg(
        F.min("digest").alias("digest")
    )
    return texts.join(F.broadcast(representatives.drop(*label_cols)), "digest").select(
        *label_cols,
        "digest",
        F.pmod("component_id", num_folds).alias("fold"),
        F.array_distinct(_extract_terms("text")).alias("terms"),
    )


def _select_predictive_terms(
    sample: DataFrame, num_categories: int, num_folds: int
) -> DataFrame:
    """Select each category's predictive terms with each fold held out, then on the full sample."""
    counts = {}
    for category in range(num_categories):
        for held_out in range(num_folds + 1):
            label = F.when(F.col("fold") != held_out, F.col(f"label_{category}"))
            counts[category, held_out] = F.array(
                F.count_if(label == 1), F.count_if(label == 0)
            )
    counts_agg = F.array(*counts.values()).alias("counts")
    totals = sample.agg(counts_agg).first()["counts"]
    fold_stats = [
        F.struct(
            F.lit(category).alias("category"),
            F.lit(held_out).alias("held_out"),
            F.col("counts")[i].alias("counts"),
            F.lit((totals[i][0] + 0.5) / (sum(totals[i]) + 1)).alias("base_rate"),
        )
        for i, (category, held_out) in enumerate(counts)
    ]
    term_counts = (
        sample.withColumn("term", F.explode("terms")).groupBy("term").agg(counts_agg)
    )
    term_stats = term_counts.select("term", F.inline(F.array(*fold_stats)))

    positives = F.col("counts")[0]
    negatives = F.col("counts")[1]
    base_rate = F.col("base_rate")
    rate = F.try_divide(positives, positives + negatives)
    negative_class_log_ratio = F.zeroifnull(F.log((1 - rate) / (1 - base_rate)))
    log_likelihood_ratio = (
        positives * F.log(rate / base_rate) + negatives * negative_class_log_ratio
    )
    predictive_terms = term_stats.filter(
        (rate > base_rate) & (log_likelihood_ratio >= _MIN_TERM_SCORE)
    )
    return predictive_terms.select("category", "held_out", "term")
