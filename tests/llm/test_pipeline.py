import random

import pytest

import corpus_pipeline
from ledgerloom.sources.parquet import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows_of

FOOTER = "All rights reserved by a made-up publisher"


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(0)
    bodies = [random_text(rng, 150) for _ in range(96)]
    sources = ["hot"] * 80 + ["books"] * 8 + [None] * 8
    clean_rows = [
        {"text": f"{body}\n{FOOTER}", "source": source}
        for body, source in zip(bodies, sources)
    ]
    duplicate_texts = [bodies[1] + " and more", bodies[2], *[bodies[3]] * 12]
    low_quality_texts = [*EDGE_CASE_TEXTS, random_text(rng, 100).replace(" ", "### ")]
    documents_df = with_conflicting_columns(
        make_corpus(spark, [*clean_rows, *duplicate_texts, *low_quality_texts])
    )
    columns, stage_outputs = documents_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = stage_outputs[name] = materialize(
            stage(spark, documents_df, "unused")
        )

    ids_by_stage = {
        name: [doc_id for (doc_id,) in rows_of(df, "doc_id")]
        for name, df in stage_outputs.items()
    }
    assert ids_by_stage["quality_rules"] == list(range(110))
    assert ids_by_stage["line_dedup"] == list(range(98))
    assert ids_by_stage["near_duplicates"] == list(range(96))
    assert (
        ids_by_stage["source_mixing"][-16:] == list(range(80, 96))
        and len(ids_by_stage["source_mixing"]) < 90
    )

    texts = [clean_rows[0]["text"], *bodies[1:]]
    expected = [(doc_id, texts[doc_id]) for doc_id in ids_by_stage["source_mixing"]]
    assert all(
        row.n_chars == len(row.text) for row in stage_outputs["source_mixing"].collect()
    )
    assert rows_of(stage_outputs["sentencepiece"], "doc_id", "decoded") == expected

    mixed_df = corpus_pipeline.mix_to_target_weights(
        spark, stage_outputs["near_duplicates"], "unused"
    )
    expected_order = [row.doc_id for row in mixed_df.collect()]
    assert rows_of(stage_outputs["sentencepiece"], "position", "doc_id") == list(
        enumerate(expected_order)
    )


@pytest.mark.parametrize(
    "ids", [[], [None, 4, 4]], ids=["empty", "null and repeated ids"]
)
def test_pipeline_runs_end_to_end_on_input_directory(spark, tmp_path, ids):
    rows = [
        {"doc_id": doc_id, "text": random_text(random.Random(0), 80), "lang": None}
        for doc_id in ids
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert rows_of(encoded_df, "doc_id") == [(doc_id,) for doc_id in ids[:2]]
