"""Queries that run the corpus operators with production settings on a directory of tables.

They return digests instead of texts and token ids, so that runs are cheap to store and compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import (
    bpe,
    exact_copies,
    jaccard,
    mixing,
    secrets,
    substrings,
    toxicity,
)
from chartlake.llm.articles import extract_articles
from chartlake.llm.columns import words
from chartlake.llm.corpus import load

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and summarize each document's remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        load(spark, data_dir, "documents")
    )
    digest = F.sha2(F.array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 90% Jaccard similarity of their three-word shingles."""
    docs = load(spark, data_dir, "documents")
    return jaccard.find_near_duplicate_groups(docs, shingle_words=3, similarity=0.9)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return tokenize(load(spark, data_dir, "documents")).drop("ids")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return secrets.find_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*secrets.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document."""
    return plan_training_mix(load(spark, data_dir, "documents")).usage()


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    extracted = extract_articles(load(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark which document to keep in each group of exact duplicates, ignoring whitespace."""
    return exact_copies.mark_duplicates(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its probability for each category in the chain."""
    docs = load(spark, data_dir, "documents")
    scored = train_toxicity_chain(docs, load(spark, data_dir, "labels")).score(docs)
    is_toxic = F.col("p_toxic") > TOXICITY_THRESHOLD
    return scored.select("doc_id", is_toxic.alias("toxic"), "p_toxic", "p_junk")


def train_toxicity_chain(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the two labelled categories: junk first, then toxic."""
    targets = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.train_chain(docs, targets, ["junk", "toxic"])


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus, cycling source weights 5, 2, 1, with at most two epochs."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), budget=1.5, max_epochs=2)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, their count and digest, and the decoded digest."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
        "ids",
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load ``RANK_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.read(os.path.join(directory, RANK_FILE))
