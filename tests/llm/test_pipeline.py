"""End-to-end tests of the five pipeline stages with known bad rows, edge cases and task failures."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.corpora import documents, generate_text, substitute_words
from tests.support import create_df, sort_rows, collect_sorted
from wrackline.sources.scratch import materialize
from wrackline.sources.tables import read_with_inferred_schema

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string"
QUESTION = generate_text(1, 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 200), "xx", f"source {doc_id % 2}")
    for doc_id in range(100, 120)
]
CLEAN_ROWS += [
    (None, generate_text(2, 50), None, None),
    (100, generate_text(3, 80_000), "xx", "source 0"),
]
# Rows that each stage is expected to remove.
BAD_ROWS_BY_STAGE = {
    "language_id": [
        (1, None, "xx", "a"),
        (2, "", None, None),
        (3, "12 34", "xx", "a"),
        (4, "ъыь юъь", None, "a"),
    ],
    "exact_dedup": [(5, CLEAN_ROWS[0][1].replace("k", "K"), "xx", "a"), CLEAN_ROWS[1]],
    "near_dedup": [(500, substitute_words(CLEAN_ROWS[2][1], [50, 90]), "xx", "a")],
    "decontamination": [
        (6, f"{generate_text(4, 99)} {substitute_words(QUESTION, [9, 19])}", "xx", "a")
    ],
}


def write_input_tables(spark, data_dir, rows: list[tuple]) -> str:
    documents(spark, rows, CORPUS_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        sum(BAD_ROWS_BY_STAGE.values(), CLEAN_ROWS),
    )


def test_each_stage_removes_expected_rows_despite_task_failures(spark, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    docs = read_with_inferred_schema(spark, folder, "documents").drop("a.b").coalesce(1)
    remaining_bad_rows = dict(BAD_ROWS_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(
            stage(spark, docs.mapInArrow(fail_on_first_attempt, docs.schema), folder)
        )
        del remaining_bad_rows[name]
        assert filtered_df.dtypes == docs.dtypes
        assert [row[:4] for row in collect_sorted(filtered_df)] == sort_rows(
            sum(remaining_bad_rows.values(), CLEAN_ROWS)
        )
        docs = filtered_df


def test_pipeline_mixes_only_clean_documents(spark, folder):
    mixed_df = corpus_pipeline.run(spark, folder)
    rows = collect_sorted(mixed_df)
    assert mixed_df.columns == [
        *read_with_inferred_schema(spark, folder, "documents").columns,
        "copy_no",
    ]
    assert {row[:4] for row in rows} == set(CLEAN_ROWS) and len(CLEAN_ROWS) < len(
        set(rows)
    ) == len(rows) <= 2 * len(CLEAN_ROWS)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
