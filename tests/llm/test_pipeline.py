"""Test each corpus pipeline stage on synthetic cases, edge cases and empty input."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    PIECE_COLUMNS,
    expected_pieces,
    random_text,
    validate_sequence_lengths,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows
from tillbook.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"
QUESTION = random_text(900, 30)
PASSAGE = "\n".join(random_text(1_000 + line, 8) for line in range(40))
# Synthetic documents: the first 40 are labelled, and every fourth of those is low quality.
TEXTS = {
    n: random_text(n, 80).replace(" ", " " if n % 4 else " | ") for n in range(40)
} | {
    50: random_text(50, 80).replace(" ", " | "),
    60: PASSAGE,
    61: PASSAGE,
    62: f"{random_text(62, 300)}\n{PASSAGE}",
    70: random_text(70, 200),
    71: random_text(70, 195),
    72: random_text(70, 160),
    73: random_text(70, 120),
    80: f"{random_text(80, 100)} {QUESTION}",
    81: f"{random_text(81, 1_000)} {QUESTION}",
}


def write_corpus(spark, folder, docs, labelled_ids):
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = table(
        spark, [(n, int(n % 4 > 0)) for n in labelled_ids], "doc_id long, quality int"
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    benchmark = table(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def stage_results(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return results


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    docs = table(
        spark,
        [(n, text, "en", len(text)) for n, text in TEXTS.items()],
        DOCUMENTS_SCHEMA,
    )
    *filtered, packed = stage_results(
        spark, write_corpus(spark, tmp_path, docs, range(40))
    )
    ids = [{doc_id for (doc_id,) in rows(result, "doc_id")} for result in filtered]
    removed_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert removed_ids == [{*range(0, 40, 4), 50}, {61}, {71, 72}, {80}]
    retained = rows(filtered[-1], "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in retained if text != TEXTS[doc_id]] == [62]
    assert all(len(text) == n_chars for _, text, n_chars in retained)
    assert_same_rows(
        rows(packed, *PIECE_COLUMNS),
        expected_pieces([row[:2] for row in retained], 2_048),
    )
    assert validate_sequence_lengths(packed, 2_048)


def test_edge_case_rows_and_conflicting_columns_pass_through_all_stages(
    spark, tmp_path
):
    records = [(1, None, None, None), (2, "", "en", 5), (None, "no id", None, 5)]
    records += [(3, "twice\nover", "en", None), (4, random_text(4, 100_000), "en", 0)]
    docs = table(spark, [*records, records[3]], DOCUMENTS_SCHEMA)
    docs = with_conflicting_columns(
        docs, "score", "removed_chunks", "component_id", "contaminated", "length"
    )
    *_, filtered, packed = stage_results(spark, write_corpus(spark, tmp_path, docs, []))
    assert_same_rows(rows(filtered), rows(docs.distinct()))
    assert_same_rows(
        rows(packed, *PIECE_COLUMNS),
        expected_pieces([row[:2] for row in records], 2_048),
    )


@pytest.mark.parametrize("content", [[], [(1, "a b", "en", 3)]], ids=["empty", "one"])
def test_run_pipeline_returns_packed_pieces(spark, tmp_path, content):
    packed = corpus_pipeline.run_pipeline(
        spark,
        write_corpus(spark, tmp_path, table(spark, content, DOCUMENTS_SCHEMA), []),
    )
    assert rows(packed, "doc_id", "length", "offset") == [(1, 3, 0)] * len(content)
