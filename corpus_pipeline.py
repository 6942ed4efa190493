"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, data_dir)`` that processes the previous stage's full
output. All but the last preserve their input columns, regardless of name. Null text is treated as
empty, a null source is treated as a separate source, duplicate rows are deduplicated, and empty
input produces no tokens.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import exact_copies, jaccard, queries
from chartlake.llm.corpus import load
from chartlake.session import build_session
from chartlake.sources.scratch import materialize_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``data_dir`` and filter out toxic documents."""
    toxicity_chain = queries.train_toxicity_chain(docs, load(spark, data_dir, "labels"))
    return toxicity_chain.reject(docs, "toxic", queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest ID."""
    return exact_copies.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster linked by 80% Jaccard similarity of five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the training mix. Documents may be repeated, or truncated at block boundaries."""
    passages_df = queries.plan_training_mix(docs).passages()
    return passages_df.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token IDs, with a digest of the decoded text for round-trip validation."""
    return queries.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder to write the tokens to, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
