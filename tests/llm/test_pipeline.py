"""End-to-end tests for the five-stage corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
from riskloom.llm.jobs import CORPUS_SCHEMAS
from riskloom.sources.tables import as_struct
from riskloom.workspace import materialize_as_parquet
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, make_random_text
from tests.support import create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = CORPUS_SCHEMAS["documents"]


def test_each_stage_produces_expected_output(spark):
    # The card number is synthetic test data.
    footer = "subscribe to our newsletter today"
    card_number = "4111111111111111"
    texts = {
        **{n: f"{make_random_text(n, 80)}\n{footer}" for n in (1, 2, 3)},
        **{n: make_random_text(4, 200) for n in (4, 5, 6)},
        7: make_random_text(7, 200),
        8: f"{make_random_text(7, 200)} postscript",
        9: f"{make_random_text(9, 80)} {card_number}",
        10: make_random_text(10, 5000),
        **dict(enumerate(EDGE_CASE_TEXTS, 100)),
    }
    rows = [(n, text, None, f"host {n}", None) for n, text in texts.items()]
    docs_df = create_documents_df(spark, rows + rows[8:9], DOCUMENTS_SCHEMA)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == [
            (field.name, field.dataType.simpleString())
            for field in as_struct(DOCUMENTS_SCHEMA)
        ]
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        stage_outputs[name] = collect_sorted_rows(docs_df, "doc_id", "text")

    assert [n for n, _ in stage_outputs["quality_rules"]] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        9,
        10,
    ]
    assert [
        n
        for n, text in stage_outputs["line_dedup"]
        if footer in text or text == texts[4]
    ] == [3, 6]
    assert [n for n, _ in stage_outputs["near_duplicates"]] == [1, 2, 3, 6, 7, 9, 10]
    assert [
        after[0]
        for before, after in zip(stage_outputs["near_duplicates"], stage_outputs["pii"])
        if before != after
    ] == [9]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "")
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (n,) for n, _ in stage_outputs["pii"]
    ]
    assert collect_sorted_rows(packed_df.filter("piece = 1"), "doc_id", "start") == [
        (10, 4096)
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
