"""Tests for source mixing, validated against hand-computed targets and the input texts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartlake.llm import queries
from chartlake.llm.mixing import mix_sources, permute
from tests.llm.samples import assert_no_python_udfs, row_counts, documents, split


def numbered_text(doc_id, num_words):
    """Build a text in which each word encodes its document ID and position."""
    return " ".join(f"{doc_id}:{position}" for position in range(num_words))


# Sources "B", "a" and null have 100, 1000 and 900 words. "b" has none, and "é" has one long text.
ROWS = [
    *[(doc_id, numbered_text(doc_id, 10), "B") for doc_id in range(10)],
    *[(doc_id, numbered_text(doc_id, 25), "a") for doc_id in range(10, 50)],
    *[(50, None, "b"), (51, " \n", "b"), (52, numbered_text(52, 4000), "é")],
    *[(doc_id, numbered_text(doc_id, 30), None) for doc_id in range(60, 90)],
]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, ROWS), (5, 2, 1), 1.5, block_words=16, shard_blocks=50
    )


def test_targets_are_capped_at_two_epochs_and_met_exactly(mix):
    usage = mix.usage().collect()
    sampled_counts = Counter()
    for row in usage:
        sampled_counts[row.source_size, round(row.target, 6)] += row.taken
    # The budget is 9000 words. "B" is capped at 200 and "a" at 2000, leaving 6800 to split between
    # weights 5 and 2. The null source is then capped at 1800.
    targets = {100: 200, 1000: 2000, 0: 0, 4000: 5000, 900: 1800}
    assert dict(sampled_counts) == {
        (size, target): target for size, target in targets.items()
    }
    assert len(usage) == len(ROWS) and all(row.taken <= 2 * row.size for row in usage)


def test_blocks_are_single_source_fixed_length_and_contain_sampled_words(mix):
    blocks = mix.blocks().collect()
    source_by_id = {doc_id: source for doc_id, _, source in ROWS}
    word_counts = Counter(word.strip() for block in blocks for word in block.words)
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )
    assert max(word_counts.values()) == 2
    assert all(
        source_by_id[doc_id] == block.source
        for block in blocks
        for doc_id in block.doc_ids
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 2 * 4
    slots_by_shard = defaultdict(list)
    for block in blocks:
        slots_by_shard[block.shard].append(block.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len(slots_by_shard[0]) == max(map(len, slots_by_shard.values())) == 50
    assert len({block.source for block in blocks if block.shard == 0}) >= 3
    assert_no_python_udfs(mix.blocks())


def test_passages_are_contiguous_and_preserve_all_columns(mix):
    passages_df = mix.passages()
    text_by_id = {doc_id: text for doc_id, text, _ in ROWS}
    actual = passages_df.collect()
    assert passages_df.columns == mix.docs.columns
    assert all(
        row.text in text_by_id[row.doc_id] and row.entry == "entry" for row in actual
    )
    assert [row.text for row in actual if row.doc_id == 11] == [text_by_id[11]] * 2
    assert sum(len(split(row.text)) for row in actual) == 9000


def test_placements_depend_on_seed_but_not_partitioning(spark, at_scale, mix):
    def build_mix(seed):
        docs_df = documents(spark, ROWS[::-1], partitions=2)
        return mix_sources(
            docs_df, (5, 2, 1), 1.5, block_words=16, shard_blocks=50, seed=seed
        )

    columns = ["shard", "slot", "offset", "doc_id", "start", "length"]
    assert row_counts(build_mix(0).placements, *columns) == row_counts(
        mix.placements, *columns
    )
    assert row_counts(build_mix(1).placements, *columns) != row_counts(
        mix.placements, *columns
    )


def test_named_weights_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, " c d e\n", None),
        (2, "f", "unnamed"),
    ]
    mix = mix_sources(documents(spark, rows), {"x": 1, None: 1}, budget=9, max_epochs=1)
    assert row_counts(mix.usage()) == {
        (1, 2, 4, 4.0, 2): 2,
        (None, 3, 3, 3.0, 3): 1,
        (2, 1, 1, 0.0, 0): 1,
    }
    assert row_counts(mix.passages(), "doc_id", "text", "source") == Counter(rows[:3])


def test_permute_is_bijective_for_any_size(spark):
    indices_df = spark.range(1, 70).withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted = indices_df.withColumn(
        "place", permute(F.col("index"), F.col("id"), F.lit(7))
    ).collect()
    assert {(row.id, row.place) for row in permuted} == {
        (row.id, row["index"]) for row in permuted
    }
    assert sum(row.place == row["index"] for row in permuted) < 0.1 * len(permuted)


def test_empty_input(spark):
    mix = mix_sources(documents(spark, []), (1,))
    assert mix.usage().collect() == mix.blocks().collect() == []


def test_source_mix_query_samples_150_percent_of_corpus(spark, sample_dir):
    usage = queries.source_mix(spark, sample_dir).toPandas()
    source_totals = usage.groupby(["source_size", "target"], as_index=False)[
        "taken"
    ].sum()
    assert (source_totals["taken"] - source_totals["target"]).abs().max() <= 0.5
    assert source_totals["target"].sum() == pytest.approx(1.5 * usage["size"].sum())
