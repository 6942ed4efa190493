"""Evaluate the classifier chain on held-out texts. The toxic words in this file are made up."""

import random

import numpy as np
import pytest

from chartlake.llm import queries
from chartlake.llm.corpus import load
from chartlake.llm.logistic import Logistic
from chartlake.llm.toxicity import ClassifierChain, train_chain
from tests.llm.samples import EDGE_CASE_TEXTS, row_counts, documents

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]
NON_TOXIC_WORDS = [a + b + c for a in "bdfgklmnpr" for b in "aeiou" for c in "lmnrst"]
RARE_WORDS = [word + suffix for word in NON_TOXIC_WORDS for suffix in "aeiou"]


def example(doc_id):
    """Generate a text and its labels. The text is toxic if it contains an insult or a threat."""
    rng = random.Random(doc_id)
    has_insult = rng.random() < 0.15
    has_threat = rng.random() < 0.1
    words = rng.choices(NON_TOXIC_WORDS, k=rng.randrange(5, 80))
    words += [rng.choice(["Grobnik!", "snarfle", "blurgh,"])] * has_insult + [
        "zorch"
    ] * has_threat
    rng.shuffle(words)
    return " ".join(words), (
        int(has_insult),
        int(has_threat),
        int(has_insult or has_threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    docs_df = documents(
        spark, [(n, example(n)[0]) for n in [*range(800), 0, 0]] + [(None, None)]
    )
    labels = [(n, *example(n)[1]) for n in [*range(800), 1]]
    labels += [(2, None, None, None), (None, 1, 1, 1), (9999, 1, 1, 1)]
    return train_chain(
        docs_df,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        CATEGORIES,
        training_rows=700,
    )


def test_predicts_all_categories_on_held_out_texts(spark, chain):
    held_out_df = documents(spark, [(n, example(n)[0]) for n in range(1000, 1500)])
    scores = chain.score(held_out_df).collect()
    n_correct = sum(
        tuple(p > 0.5 for p in probs) == example(n)[1] for n, *probs in scores
    )
    assert n_correct >= 0.99 * len(scores)


def test_later_classifiers_use_earlier_predictions(chain):
    assert [len(classifier.earlier) for classifier in chain.links.values()] == [0, 1, 2]
    assert min(chain.links["toxic"].earlier) > 1


def test_probabilities_propagate_through_chain(spark):
    classifiers = {
        "first": Logistic(0.0, np.array([np.log(3)]), np.array([])),
        "second": Logistic(-3.0, np.array([0.0]), np.array([4.0])),
    }
    scores_df = ClassifierChain(["zorch"], classifiers).score(
        documents(spark, [(1, "ZORCH, zorch")])
    )
    assert tuple(scores_df.first()) == pytest.approx((1, 0.75, 0.5))


def test_chain_trains_on_out_of_fold_predictions(spark, monkeypatch):
    fit_inputs = []

    class SpyClassifier:
        def __init__(self, examples, targets, usable):
            self.seen = ~np.isnan(targets)
            fit_inputs.append(examples)

        def predict(self, examples):
            return self.seen.astype(float)

    monkeypatch.setattr(Logistic, "fit", SpyClassifier)
    docs_df = documents(spark, [(n, example(n)[0]) for n in range(30)])
    labels_df = spark.createDataFrame(
        [(n, *example(n)[1]) for n in range(30)], LABEL_SCHEMA
    )
    train_chain(docs_df, labels_df, CATEGORIES, training_rows=20)
    assert fit_inputs[-1].earlier.tolist() == [[0.0, 0.0]] * 20


def test_filter_scans_full_text_and_keeps_edge_case_rows(spark, chain):
    long_text = " ".join(NON_TOXIC_WORDS * 300)
    non_toxic_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (None, "bal"),
        (3, "one"),
    ]
    docs_df = documents(
        spark, [*non_toxic_rows, (20, f"{long_text} zorch"), (None, "Snarfled.")]
    )
    filtered_df = chain.reject(docs_df, "toxic")
    assert filtered_df.columns == docs_df.columns
    assert row_counts(filtered_df, "doc_id", "text") == row_counts(
        documents(spark, non_toxic_rows), "doc_id", "text"
    )


def test_chain_trained_without_labels_rejects_nothing(spark):
    untrained_model = train_chain(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA), CATEGORIES
    )
    assert (
        untrained_model.reject(documents(spark, [(1, "zorch")]), "toxic").count() == 1
    )
    assert untrained_model.score(documents(spark, [])).collect() == []


def test_held_out_accuracy_on_realistic_corpus(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = load(spark, larger_sample_dir, "documents")
    labels_df = load(spark, larger_sample_dir, "labels")
    model = queries.train_toxicity_chain(docs_df, labels_df.where("doc_id % 4 > 0"))
    scores_pdf = (
        model.score(docs_df)
        .join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .toPandas()
    )
    flag_rates = (
        (scores_pdf["p_toxic"] > queries.TOXICITY_THRESHOLD)
        .groupby(scores_pdf["toxic"])
        .mean()
    )
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01


def train_single_label_chain(spark, examples):
    """Train a chain with a single classifier from (text, is_toxic) pairs."""
    docs_df = documents(spark, enumerate(text for text, _ in examples))
    labels = [(n, is_toxic) for n, (_, is_toxic) in enumerate(examples)]
    return train_chain(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int"), ["toxic"]
    )


def test_vocabulary_includes_all_predictive_terms(spark):
    rng = random.Random(0)
    toxic_examples = [
        (" ".join(rng.sample(RARE_WORDS, len(RARE_WORDS))), 1) for _ in range(20)
    ]
    toxic_examples += [(f"{word} zorch", 1) for word in NON_TOXIC_WORDS[:10]]
    non_toxic_examples = [(word, 0) for word in NON_TOXIC_WORDS[:100]]
    model = train_single_label_chain(spark, toxic_examples + non_toxic_examples)
    assert {*RARE_WORDS, "zorch"} <= set(model.vocabulary)
    filtered_df = model.reject(documents(spark, [(1, "zorch"), (2, "bal")]), "toxic")
    assert row_counts(filtered_df, "text") == {("bal",): 1}


def test_near_duplicate_toxic_texts_count_once_in_training(spark):
    rng = random.Random(0)
    near_duplicates = [
        " ".join([*RARE_WORDS[:n], "zorch", *RARE_WORDS[n + 1 :]]) for n in range(300)
    ]
    whitespace_variants = [
        "".join(word + rng.choice(["", " ", "\n"]) for word in RARE_WORDS)
        for _ in range(100)
    ]
    examples = [(text, labels[-1]) for text, labels in map(example, range(800))]
    model = train_single_label_chain(
        spark,
        examples
        + [(f"{text} zorch", 1) for text in near_duplicates + whitespace_variants],
    )

    held_out_df = documents(spark, [(n, example(n)[0]) for n in range(1000, 1500)])
    scores = model.score(held_out_df).collect()
    flagged = [
        [p > 0.5 for n, p in scores if example(n)[1][-1] == is_toxic]
        for is_toxic in (0, 1)
    ]
    assert np.mean(flagged[1]) >= 0.99 and np.mean(flagged[0]) <= 0.01
    assert set(RARE_WORDS).isdisjoint(model.vocabulary)


def test_training_keeps_near_duplicates_with_different_labels(spark):
    texts = [
        " ".join(random.Random(n).choices(NON_TOXIC_WORDS, k=100)) for n in range(41)
    ]
    examples = [
        (text + " zorch" * is_toxic, is_toxic) for text in texts for is_toxic in (0, 1)
    ]
    held_out_df = documents(
        spark, [(is_toxic, text) for text, is_toxic in examples[-2:]]
    )
    assert row_counts(
        train_single_label_chain(spark, examples[:-2]).reject(held_out_df, "toxic"),
        "doc_id",
    ) == {(0,): 1}
