"""Skew-aware exact deduplication that handles heavy hitters separately.

Misra-Gries summaries find the frequent digests in one pass with fixed memory. Their groups are
counted exactly and the winning rows are broadcast, so these duplicates are resolved map-side. Only
the remaining digests are shuffled, and none of them is frequent enough to overload a task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.columns import WHITE_SPACE, null_to_empty
from chartlake.llm.corpus import pack_row
from chartlake.operators.ranking import first_per_group
from chartlake.sources.scratch import materialize

# Enough to find every digest that covers 0.1% of the rows. Also bounds the broadcast size.
COUNTERS = 8192
_TASKS_PER_SUMMARY = 256


def mark_duplicates(docs: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Group texts that are equal ignoring whitespace, and flag the row to keep in each group.

    The longest original text is kept, with ties broken by the lowest ``doc_id``. Returns one row
    per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Null, empty and blank texts form one group. Null ids sort last in a tie. Duplicate rows are
    each counted, and exactly one row per group is kept. Other columns are ignored. Empty input
    returns an empty result.
    """
    candidates = _materialize_candidates(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(candidates, num_counters))
    digest_window = Window.partitionBy("digest")
    long_tail = candidates.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        candidates.join(heavy_hitters, "digest")
        .unionByName(long_tail)
        .select(
            "claim.merit.doc_id",
            F.col("winner.merit.doc_id").alias("keep_id"),
            "group_size",
            (F.col("claim.row") == F.col("winner.row")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame, num_counters: int = COUNTERS) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with all columns regardless of name."""
    heavy_hitters = F.broadcast(
        find_heavy_hitters(_materialize_candidates(docs), num_counters)
    )
    rows = docs.select(pack_row(), normalized_digest(), _dedup_priority()).join(
        heavy_hitters, "digest", "left"
    )
    candidates = rows.filter(
        F.col("winner").isNull() | (F.col("merit") <= F.col("winner.merit"))
    )
    return first_per_group(candidates, ["digest"], ["merit", "row.text"]).select(
        "row.*"
    )


def find_heavy_hitters(candidates: DataFrame, num_counters: int) -> DataFrame:
    """Return the exact group size and winning row for up to ``num_counters`` frequent digests."""
    # approx_top_k maintains a Misra-Gries summary. Merging summaries per group of tasks avoids
    # sending one summary per input task to a single reducer.
    summary = F.call_function(
        "approx_top_k", F.hex("digest"), F.lit(num_counters), F.lit(num_counters)
    )
    frequent_digests = (
        candidates.withColumn(
            "tasks", F.floor(F.spark_partition_id() / _TASKS_PER_SUMMARY)
        )
        .groupBy("tasks")
        .agg(summary.alias("summary"))
        .select(F.inline("summary"))
        .groupBy(F.unhex("item").alias("digest"))
        .agg(F.sum("count").alias("estimate"))
        .filter(F.col("estimate") > 1)
        .orderBy(F.desc("estimate"), "digest")
        .limit(num_counters)
    )
    grouped = candidates.join(
        F.broadcast(frequent_digests), "digest", "left_semi"
    ).groupBy("digest")
    return materialize(
        grouped.agg(F.min("claim").alias("winner"), F.count("*").alias("group_size"))
    )


def _materialize_candidates(docs: DataFrame) -> DataFrame:
    """Materialize each row's digest and unique sort key (``claim``). The lowest key is kept."""
    sort_key = F.struct(_dedup_priority(), F.monotonically_increasing_id().alias("row"))
    return materialize(docs.select(normalized_digest(), sort_key.alias("claim")))


def normalized_digest() -> Column:
    """Return the SHA-256 ``digest`` of the text with all whitespace removed."""
    normalized = reduce(
        lambda text, char: F.replace(text, F.lit(char)),
        WHITE_SPACE,
        null_to_empty("text"),
    )
    return F.unhex(F.sha2(normalized, 256)).alias("digest")


def _dedup_priority() -> Column:
    negated_length = (-F.length(null_to_empty("text"))).alias("shortness")
    return F.struct(
        negated_length, F.isnull("doc_id").alias("unnumbered"), "doc_id"
    ).alias("merit")
