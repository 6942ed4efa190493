"""End-to-end pipeline tests with injected toxic and duplicate texts. The toxic word is made up."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from chartlake.llm.corpus import TABLES
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, split


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input rows of each pipeline stage, keyed by stage name."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run_stage(spark, docs_df, data_dir):
            stage_inputs[name] = docs_df.collect()
            assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            return stage(spark, docs_df, data_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def run(spark, data_dir, texts, labels):
    docs = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], None)
        for doc_id, text in texts
    ]
    for name, rows in (("documents", docs), ("labels", labels)):
        df = spark.createDataFrame(rows, TABLES[name]).coalesce(2)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return corpus_pipeline.run(spark, str(data_dir)).collect()


def test_each_stage_processes_previous_stage_output(spark, tmp_path, inputs):
    clean = {doc_id: " ".join(random_words(doc_id, 100)) for doc_id in range(60)}
    toxic = {
        doc_id: " ".join([*random_words(doc_id, 100), "zorch"])
        for doc_id in range(100, 130)
    }
    duplicates = [
        (200, clean[1] + "\n"),
        (2, clean[2]),
        (None, clean[3]),
        (201, clean[4] + " more"),
    ]
    texts = [
        *clean.items(),
        *toxic.items(),
        *duplicates,
        *enumerate(EDGE_CASE_TEXTS, start=300),
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in [*range(50), *range(100, 120)]
    ]
    encoded = run(spark, tmp_path, texts, labels)

    ids_by_stage = [Counter(row.doc_id for row in rows) for rows in inputs.values()]
    assert ids_by_stage[0] - ids_by_stage[1] == Counter(toxic.keys())
    assert ids_by_stage[1] - ids_by_stage[2] == Counter([1, 2, None, 300, 301])
    assert ids_by_stage[2] - ids_by_stage[3] == Counter([201])
    words_before_mix, words_after_mix = (
        sum(len(split(row.text)) for row in inputs[name])
        for name in ("source_mix", "bpe_encoding")
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=2)
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in inputs["bpe_encoding"]
    )


def test_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == []
