"""Model tests on holdout dates, with metrics computed independently of the reported scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.functions.text import words
from chartlake.models import next_day, queries, segments, titles
from chartlake.models.features import build_snapshot_examples
from chartlake.models.outcome import TrainingResult, model_scores
from chartlake.models.queries import HOLDOUT_FROM
from chartlake.sources import schemas
from chartlake.sources.datasets import load
from tests.awkward_dataset import write_edge_case_dataset
from tests.builders import make_df, snapshot, write_dataset
from tests.comparison import assert_matches_sql, rows, run_sql

NEXT_DAYS = """(
    SELECT today.video_id, today._batch_date, later.video_id IS NOT NULL AS still_trending,
        greatest(later.view_count - today.view_count, 0) AS actual_gain
    FROM video_snapshots today LEFT JOIN video_snapshots later
        ON later.video_id = today.video_id AND later._batch_date::DATE = today._batch_date::DATE + 1
    WHERE today._batch_date::DATE + 1 IN (SELECT _batch_date::DATE FROM video_snapshots))"""

# Query name -> (prediction column, validity predicate, reference SQL for the other columns).
DETERMINISTIC_CHECKS = {
    "predict_still_trending": (
        "probability",
        lambda probability: 0 <= probability <= 1,
        f"SELECT * EXCLUDE (actual_gain) FROM {NEXT_DAYS} WHERE _batch_date >= '{HOLDOUT_FROM}'",
    ),
    "forecast_view_gain": (
        "predicted_gain",
        lambda gain: 0 <= gain < math.inf,
        f"""SELECT * EXCLUDE (still_trending) FROM {NEXT_DAYS}
        WHERE still_trending AND _batch_date >= '{HOLDOUT_FROM}'""",
    ),
    "classify_category": (
        "predicted_category",
        lambda category: category is not None,
        f"""SELECT * EXCLUDE (debut) FROM (
            SELECT video_id, arg_max(category_id, _batch_date) AS category_id,
                min(_batch_date) AS debut FROM video_snapshots GROUP BY video_id)
        WHERE category_id IS NULL OR debut >= '{HOLDOUT_FROM}'""",
    ),
    "channel_segments": (
        "segment",
        lambda segment: segment in range(6),
        """SELECT channel_id, ln(count(*)) AS presence, ln(avg(view_count)) AS audience,
            ln(1 + 1000 * greatest(sum(like_count), 0) / sum(view_count)) AS liking,
            ln(1 + 1000 * greatest(sum(comment_count), 0) / sum(view_count)) AS talking
        FROM video_snapshots WHERE channel_id IS NOT NULL AND view_count > 0 GROUP BY ALL""",
    ),
}


@pytest.fixture
def silver(spark, sample_dir):
    return load(spark, sample_dir, "video_snapshots")


@pytest.fixture(params=["awkward", "one unchanging video"])
def odd_dir(request, spark, tmp_path):
    if request.param == "awkward":
        return write_edge_case_dataset(tmp_path)
    snapshots = [
        snapshot("a", f"2024-02-{day}", category_id="7") for day in range(13, 17)
    ]
    return write_dataset(tmp_path, video_snapshots=snapshots)


@pytest.mark.parametrize("name", DETERMINISTIC_CHECKS)
def test_every_row_has_valid_prediction(spark, odd_dir, name):
    prediction_column, is_valid, sql = DETERMINISTIC_CHECKS[name]
    result = getattr(queries, name)(spark, odd_dir)
    assert_matches_sql(result.drop(prediction_column), sql, odd_dir)
    assert all(is_valid(value) for (value,) in rows(result, prediction_column))


def test_models_return_default_predictions_without_training_data(spark):
    holdout = [
        snapshot("a", day, category_id="7") for day in ("2024-03-01", "2024-03-02")
    ]
    silver = make_df(spark, schemas.SNAPSHOT, holdout)
    jobs = [
        next_day.predict_still_trending,
        next_day.forecast_view_gain,
        titles.classify_category,
    ]
    assert [job(silver, HOLDOUT_FROM).predictions.first()[-1] for job in jobs] == [
        0.5,
        0.0,
        None,
    ]


def test_features_do_not_leak_future_snapshots(silver):
    within_cutoff = F.col("_batch_date") <= "2024-01-20"
    all_examples, features = build_snapshot_examples(silver)
    early_examples, _ = build_snapshot_examples(silver.where(within_cutoff))
    columns = ["video_id", "_batch_date", *features]
    assert rows(all_examples.where(within_cutoff), *columns) == rows(
        early_examples, *columns
    )


def test_still_trending_auc_is_well_above_chance(silver):
    result = next_day.predict_still_trending(silver, HOLDOUT_FROM)
    scored = result.predictions.toPandas()
    n_pos = scored.still_trending.sum()
    n_neg = (~scored.still_trending).sum()
    auc = (
        scored.probability.rank()[scored.still_trending].mean() - (n_pos + 1) / 2
    ) / n_neg
    assert auc > 0.7
    assert result.scores["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_view_gain_forecast_halves_median_baseline_error(silver, sample_dir):
    result = next_day.forecast_view_gain(silver, HOLDOUT_FROM)
    scored = result.predictions.toPandas()
    training_sql = (
        f"{NEXT_DAYS} WHERE still_trending AND _batch_date < '{HOLDOUT_FROM}'"
    )
    median = run_sql(f"SELECT median(actual_gain) FROM {training_sql}", sample_dir)[0][
        0
    ].as_py()
    errors = {
        name: (np.log1p(forecast) - np.log1p(scored.actual_gain)).abs().mean()
        for name, forecast in [
            ("model_error", scored.predicted_gain),
            ("constant_error", median),
        ]
    }
    assert errors["model_error"] < 0.5 * errors["constant_error"]
    assert result.scores == pytest.approx(errors, rel=0.001)


def test_category_classifier_beats_majority_class_baseline(silver):
    result = titles.classify_category(silver, HOLDOUT_FROM)
    labelled = result.predictions.dropna(subset="category_id").toPandas()
    accuracy = (labelled.category_id == labelled.predicted_category).mean()
    assert accuracy > labelled.category_id.value_counts(normalize=True).max() + 0.4
    assert result.scores["accuracy"] == pytest.approx(accuracy)


def test_segments_have_low_inertia_and_match_nearest_centroid(silver):
    channels = segments.segment_channels(silver).toPandas()
    features = channels[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(channels.segment).mean().to_numpy()
    assert len(centroids) == 6
    distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[channels.index, channels.segment].sum() <= 0.5 * scaled.size
    assert (distances.argmin(axis=1) == channels.segment).mean() >= 0.95


def test_unsupervised_topics_align_with_categories(silver):
    videos = (
        silver.dropna(subset="category_id")
        .select("category_id", "video_title")
        .distinct()
    )
    documents = videos.withColumn("words", words("video_title"))
    assigned = titles.assign_topics(documents, topics=12, iterations=12).toPandas()
    by_topic = assigned.groupby("topic").category_id
    purity = by_topic.agg(
        lambda categories: categories.value_counts().max()
    ).sum() / len(assigned)
    assert purity > 1.75 * assigned.category_id.value_counts(normalize=True).max()
    assert assigned.keywords.nunique() == assigned.topic.nunique() == 12


def test_no_word_is_dropped_when_vocabulary_exceeds_feature_count(spark):
    records = [
        ([f"rare{n}", f"own{n}-{copy}"],) for n in range(100) for copy in range(2)
    ]
    documents = make_df(spark, "words ARRAY<STRING>", [*records, (["alone"],), ([],)])
    assigned = titles.assign_topics(documents, topics=2, iterations=1, features=8)
    assert sorted(row.words for row in assigned.where("topic IS NULL").collect()) == [
        [],
        ["alone"],
    ]

    # Each word of category "b" is rarer than every word of category "a".
    common_title = " ".join(f"common{n}" for n in range(16))
    labelled_titles = [(common_title, "a")] * 100 + [
        (f"rare{n}", "b") for n in range(60)
    ]
    videos = [
        snapshot(f"{day}/{n}", day, video_title=title, category_id=category)
        for day in ("2024-01-01", "2024-03-01")
        for n, (title, category) in enumerate(labelled_titles)
    ]
    result = titles.classify_category(
        make_df(spark, schemas.SNAPSHOT, videos), HOLDOUT_FROM, 16
    )
    assert result.scores["accuracy"] > 0.7


def test_scores_are_persisted_to_lake(spark, lake):
    for accuracy in (0.5, None):
        TrainingResult(spark.range(1), {"accuracy": accuracy}).reported(lake, "guess")
    stored = rows(model_scores(lake).read_registered(), "model", "score", "value")
    assert stored == [("guess", "accuracy", 0.5), ("guess", "accuracy", None)]


def test_topic_shares_account_for_every_snapshot(spark, odd_dir):
    result = queries.title_topics(spark, odd_dir)
    totals = result.groupBy("_batch_date").agg(
        F.sum("snapshots").alias("snapshots"), F.sum("share").alias("share")
    )
    totals_sql = (
        "count(*) AS snapshots, 1::DOUBLE AS share FROM video_snapshots GROUP BY ALL"
    )
    assert_matches_sql(totals, f"SELECT _batch_date, {totals_sql}", odd_dir)
    topic_rows = result.collect()
    shares = {(row._batch_date, row.topic): row.share for row in topic_rows}
    dates = sorted({day for day, _ in shares})
    prev_day = dict(zip(dates[1:], dates))
    for row in topic_rows:
        prev_share = shares.get((prev_day.get(row._batch_date), row.topic), 0)
        assert row.share_change == (
            row.share - prev_share if row._batch_date in prev_day else None
        )
