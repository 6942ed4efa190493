"""Mix sources by target weight into shards of fixed-length word blocks.

Each source's documents are concatenated and split into blocks. Every slot in every shard samples a
source, giving multinomial counts per shard. A source's n-th slot gets the n-th block of a
pseudorandom permutation that changes each epoch. Planning uses only sizes and indices; texts are
moved once, when blocks or passages are requested.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.columns import words_with_whitespace
from chartlake.llm.corpus import KEY_COLUMNS, document_key, pack_row
from chartlake.operators.joins import LookupTable, null_safe_join
from chartlake.operators.ranking import first_per_group
from chartlake.operators.running import running
from chartlake.sources.scratch import materialize

BLOCK_WORDS = 2048
SHARD_BLOCKS = 8192
_SHUFFLE_ROUNDS = 64
_MIN_TICKET_RANGES = 4096
_SLOTS_PER_TASK = 200_000
_CONTENT_COLUMNS = ("text", "source")

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A plan that assigns document spans to the blocks of a data mix.

    ``placements`` has one row per document span in a block: ``shard``, ``slot``, the ``offset``
    within the block, ``source``, ``epoch``, ``doc_id``, and the span's ``start`` and ``length``
    in words.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: LookupTable
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and sampled words (``taken``)."""
        sampled_words = self.placements.groupBy("entry").agg(
            F.sum("length").alias("taken")
        )
        return self.sources.join_to(
            self.sizes.join(sampled_words, "entry", "left")
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return each block's ``source``, ``doc_ids`` and ``words`` by ``shard`` and ``slot``.

        A block can be partial only if it ends an epoch or reaches its source's target.
        """
        spans = self._with_words(self.placements, "shard", "slot", "source", "offset")
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("offset", "row.doc_id", "words"))
        )
        return (
            spans.groupBy("shard", "slot", "source")
            .agg(sorted_spans.alias("parts"))
            .withColumns(
                {"doc_ids": F.col("parts.doc_id"), "words": F.flatten("parts.words")}
            )
            .drop("parts")
        )

    def passages(self) -> DataFrame:
        """Return the mix in the input schema, with one row per contiguous span and epoch.

        ``text`` holds the span, which is usually the whole document. Other columns are preserved.
        """
        span_window = Window.partitionBy("entry", "epoch").orderBy("start")
        skipped_words = (
            F.col("start") + F.col("length") - F.sum("length").over(span_window)
        )
        merged_spans = (
            self.placements.withColumn("skipped", skipped_words)
            .groupBy("entry", "epoch", "skipped", *KEY_COLUMNS)
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        )
        row = F.col("row").withField("text", F.array_join("words", ""))
        return self._with_words(merged_spans).select(row.alias("row")).select("row.*")

    def _with_words(self, spans: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each span's ``words`` and its document as ``row``, tokenizing each text once."""
        spans_by_doc = spans.groupBy(*KEY_COLUMNS, "entry").agg(
            F.collect_list(F.struct("start", "length", *extra_columns)).alias("wanted")
        )
        docs = first_per_group(
            self.docs.select(*document_key(_CONTENT_COLUMNS), pack_row()),
            KEY_COLUMNS,
            KEY_COLUMNS,
        )
        tokenized = docs.join(spans_by_doc, KEY_COLUMNS).select(
            F.col("row").withField("text", F.lit("")).alias("row"),
            "wanted",
            F.explode(F.array(words_with_whitespace("row.text"))).alias("words"),
        )
        words = F.slice("words", F.col("start") + 1, F.col("length")).alias("words")
        return tokenized.select("row", "words", F.inline("wanted")).select(
            "row", words, *extra_columns
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence that is cycled over the sources in code point order. Each target is capped at
    ``max_epochs`` times the source's size and the excess is redistributed. Each source contributes
    exactly its target, rounded to whole words. The plan depends on the rows and the seed, not on
    partitioning.

    A null source is treated as a separate source and sorts last. Null and blank texts have size 0
    and are never sampled. Duplicate rows and rows with a null id each count as a document. Other
    columns may have any name. Empty input produces an empty mix.
    """
    if min(block_words, shard_blocks) < 1 or min(budget, max_epochs) < 0:
        raise ValueError(
            "blocks and shards cannot be empty, nor a budget or epochs negative"
        )
    sizes = materialize(
        docs.select(
            *document_key(_CONTENT_COLUMNS),
            "doc_id",
            "source",
            F.size(words_with_whitespace("text")).cast("long").alias("size"),
            F.monotonically_increasing_id().alias("entry"),
        )
    )
    targets = _compute_targets(sizes, weights, budget, max_epochs)
    sources = LookupTable(
        _add_quotas(targets, block_words),
        ["source"],
        slots=F.sum("quota"),
        sources=F.count("*"),
    )
    assignments = _assign_blocks_to_slots(
        _count_shard_slots(sources, shard_blocks, seed), sources, block_words, seed
    )
    spans = null_safe_join(
        _pack_documents(sizes, block_words, seed), assignments, ["source", "block"]
    )
    placements = spans.withColumn(
        "length", F.least("length", F.col("room") - F.col("offset"))
    )
    return MixPlan(
        docs, sizes, sources, placements.filter(F.col("length") > 0).drop("room")
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which supports any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(key, round_number), 1) - position, size
        )
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def _compute_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Sources saturate in order of capacity per unit weight. Assuming all preceding sources are
    saturated gives each source a lower bound on the water level, and the highest bound is exact.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight, capacity = F.col("weight"), F.col("room")
    sources = sources.withColumn("weight", _source_weight(weights)).withColumn(
        "room",
        F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0),
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(F.try_divide(capacity, weight), "source")
    allocated = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * float(budget) - allocated,
        remaining_weight,
    )
    target = F.least(capacity, weight * F.max("level").over(global_window))
    sources_with_level = sources.withColumn("level", level)
    return sources_with_level.select("source", "source_size", target.alias("target"))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)), F.lit(list(named_weights.values()))
        )
        mapped_weight = F.try_element_at(
            weight_map.cast("map<string,double>"), F.col("source")
        )
        null_source_weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
        return F.coalesce(null_source_weight, mapped_weight, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in values])[source_index % len(values)]


def _add_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word and slot quotas, and a range of sampling tickets, one per slot."""
    size = F.greatest("source_size", F.lit(1))
    target_words = F.round("target").cast("long")
    num_blocks = F.ceil(size / block_words)
    quota = _integer_divide(target_words, size) * num_blocks + F.ceil(
        target_words % size / block_words
    )
    quotas = targets.withColumns(
        {"wanted": target_words, "blocks": num_blocks, "quota": quota}
    )
    cumulative_quota = F.sum("quota").over(Window.orderBy("source"))
    return quotas.withColumn("first_ticket", cumulative_quota - F.col("quota"))


def _count_shard_slots(sources: LookupTable, shard_blocks: int, seed: int) -> DataFrame:
    """Count each source's slots per shard, with its total over earlier shards as ``before``.

    Draws that exceed a source's quota are discarded. Unfilled quota goes into the final shards.
    """
    num_slots = sources.measures["slots"] or 0
    num_shards = num_slots // shard_blocks
    range_size = num_slots // max(_MIN_TICKET_RANGES, sources.measures["sources"]) + 1
    first_ticket = F.col("first_ticket")
    last_ticket = F.col("first_ticket") + F.col("quota") - 1
    ranges = F.sequence(
        _integer_divide(first_ticket, range_size),
        _integer_divide(last_ticket, range_size),
    )
    source_ranges = sources.rows.filter(F.col("quota") > 0).withColumn(
        "range", F.explode(ranges)
    )
    ticket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(num_slots, 1)))
    draws = sources.rows.sparkSession.range(num_shards * shard_blocks).select(
        _integer_divide(F.col("id"), shard_blocks).alias("shard"),
        ticket.alias("ticket"),
        _integer_divide(ticket, range_size).alias("range"),
    )
    matched = (
        LookupTable(source_ranges, ["range"])
        .join_to(draws)
        .filter(F.col("ticket").between(first_ticket, last_ticket))
    )
    counts = materialize(matched.groupBy("source", "quota", "shard").count())
    counts = running(counts, ["shard"], ["source"], sums={"through": "count"})
    prior_count = F.col("through") - F.col("count")
    capped_count = (F.least("through", "quota") - prior_count).alias("count")

    totals = counts.groupBy("source").agg(F.sum("count").alias("drawn"))
    unfilled = null_safe_join(sources.rows, totals, ["source"], "left").fillna(
        0, "drawn"
    )
    unfilled = unfilled.withColumn("size", F.col("quota") - F.col("drawn")).filter(
        F.col("size") > 0
    )
    unfilled = unfilled.withColumn("end", F.sum("size").over(Window.orderBy("source")))
    remainder_counts = _split_at_block_boundaries(unfilled, shard_blocks).select(
        "source", F.col("block") + num_shards, F.col("drawn") + F.col("start"), "length"
    )
    sampled_counts = counts.select(
        "source", "shard", prior_count.alias("before"), capped_count
    )
    return sampled_counts.filter(F.col("count") > 0).union(remainder_counts)


def _assign_blocks_to_slots(
    counts: DataFrame, sources: LookupTable, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to each slot, with the words remaining in its source's target as ``room``."""
    draws = F.sequence("before", F.col("before") + F.col("count") - 1)
    # Each count explodes into hundreds of slots. The planner cannot estimate that, so set the
    # partition count explicitly and materialize the slots before it picks a join strategy.
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        (sources.measures["slots"] or 0) // _SLOTS_PER_TASK, parallelism
    )
    slots = (
        sources.join_to(counts)
        .repartition(num_partitions, "shard")
        .withColumn("draw", F.explode(draws))
    )
    epoch = _integer_divide(F.col("draw"), F.col("blocks"))
    index = F.col("draw") % F.col("blocks")
    # Keep a source's partial final block last, so the word count before any draw is known.
    num_full_blocks = _integer_divide(F.col("source_size"), block_words)
    permuted_index = permute(
        index, num_full_blocks, F.xxhash64("source", epoch, F.lit(seed))
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source", "draw", F.lit(seed)), "source"
    )
    assignments = slots.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "source",
        epoch.alias("epoch"),
        F.when(index < num_full_blocks, permuted_index).otherwise(index).alias("block"),
        (F.col("wanted") - epoch * F.col("source_size") - index * block_words).alias(
            "room"
        ),
    )
    return materialize(assignments)


def _pack_documents(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents in random order and split them at block boundaries."""
    sort_keys = [F.xxhash64(*KEY_COLUMNS, F.lit(seed)), "entry"]
    packed = running(
        sizes.filter(F.col("size") > 0), sort_keys, ["source"], sums={"end": "size"}
    )
    return _split_at_block_boundaries(packed, block_words).drop("size", "end")


def _split_at_block_boundaries(intervals: DataFrame, block_size: int) -> DataFrame:
    """Split intervals, defined by ``size`` and ``end``, at multiples of ``block_size``.

    Each span has a ``block``, an ``offset`` in it, a ``start`` in the interval and a ``length``.
    """
    start = F.col("end") - F.col("size")
    end = F.col("end")
    blocks = F.sequence(
        _integer_divide(start, block_size), _integer_divide(end - 1, block_size)
    )
    block_start = F.col("block") * block_size
    span_start = F.greatest(start, block_start)
    return intervals.withColumn("block", F.explode(blocks)).withColumns(
        {
            "offset": span_start - block_start,
            "start": span_start - start,
            "length": F.least(end, block_start + block_size) - span_start,
        }
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
