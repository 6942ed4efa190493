"""Tests for raw file landing and bronze ingestion. All corrupt files here are synthetic."""

import json

import pytest
from hypothesis import strategies as st

from chartlake.analytics.charts import compute_rank_changes
from chartlake.session import DEFAULTS
from chartlake.sources import schemas
from chartlake.sources.raw_zone import parse_records
from tests.builders import make_df, item, land, local_path
from tests.comparison import rows


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session without the library's default config, as bronze must not depend on it."""
    session = spark.newSession()
    for config_key in DEFAULTS:
        if session.conf.isModifiable(config_key):
            session.conf.unset(config_key)
    return session


@pytest.fixture
def raw(lake):
    return lake.raw_zone()


def test_relanding_a_date_overwrites_only_its_files(spark, raw):
    schema = "etag STRING, _batch_date STRING"
    raw.land(
        make_df(
            spark,
            schema,
            [("a", "2024-03-01"), ("b", "2024-03-01"), ("c", "2024-03-02")],
        )
    )
    raw.land(make_df(spark, schema, [(' "ü"\n', "2024-03-02")]))
    documents = [
        json.loads(path.read_bytes()) for path in local_path(raw.root).rglob("*.json")
    ]
    assert sorted(document["etag"] for document in documents) == [' "ü"\n', "a", "b"]


def test_single_partition_input_is_written_by_multiple_tasks(spark, raw, monkeypatch):
    monkeypatch.setattr("chartlake.sources.raw_zone.FILES_PER_TASK", 5)
    responses_df = make_df(
        spark, "n INT, _batch_date STRING", [(n, "2024-03-01") for n in range(20)]
    )
    raw.land(responses_df.coalesce(1))
    task_ids = [
        path.name.split("-")[1] for path in local_path(raw.root).rglob("*.json")
    ]
    assert len(task_ids) == 20 and len(set(task_ids)) >= 4


def test_restore_preserves_bytes_and_prevents_path_traversal(spark, raw):
    bodies = {"2024-03-01": '{\r\n "é": 1}', "../outside": "", "latest": "no JSON\n"}
    archived_files = [
        {"file_id": file_id, "batch_date": batch_date, "body": body}
        for file_id, (batch_date, body) in enumerate(bodies.items())
    ]
    assert raw.restore(make_df(spark, schemas.LANDED_FILE, archived_files)) == 3
    restored = {
        batch_date: path.read_bytes().decode()
        for batch_date, [folder] in raw.folders().items()
        for path in local_path(folder).iterdir()
    }
    assert restored == bodies


def test_malformed_file_yields_one_corrupt_record_with_only_raw_text(spark):
    valid_response = {
        "etag": "e",
        "items": [item("a"), None],
        "pageInfo": {"totalResults": 2},
        "feedId": 1,
    }
    malformed_bodies = []
    for text in (
        json.dumps(valid_response),
        json.dumps([valid_response, valid_response]),
    ):
        for pos in range(1, len(text)):
            for body in (
                text[:pos],
                text[:pos] + text[pos + 1 :],
                f"{text[:pos]}]{text[pos:]}",
            ):
                try:
                    json.JSONDecoder().raw_decode(body)
                except ValueError:
                    malformed_bodies.append(body)
    parsed_df = parse_records(
        make_df(spark, "body STRING", [(body,) for body in malformed_bodies])
    )
    assert rows(parsed_df, "_corrupt_record", "etag", "items") == [
        (body, None, None) for body in sorted(malformed_bodies)
    ]


NAMES = st.sampled_from(
    ["items", "id", "ID", "error", "feedId", "body", "x", "a.b", "`", "", "é"]
)
SCALARS = st.sampled_from([None, True, 1, 1.5, 1e300, 10**30, "", "text"])
JSON_VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(NAMES, children, max_size=3),
)
RESPONSE_BATCHES = st.lists(
    st.dictionaries(NAMES, JSON_VALUES, min_size=2), min_size=1, max_size=3
)
