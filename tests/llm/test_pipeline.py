"""Tests for the pipeline from raw documents to sequences. Injected rows and credentials are synthetic."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from carecorpus.llm.documents import read_table
from carecorpus.storage import materialize, get_shared_folder
from tests.llm.support import EDGE_CASE_TEXTS, prose, read_column_by_doc_id


def run_stages(spark, df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(
            stage(spark, df.selectExpr("*", "'x' AS score"), data_dir), name
        )
        yield df


def test_each_stage_processes_previous_stage_output(spark, table, data_dir):
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    quality_labels = read_column_by_doc_id(data_dir, "labels", "quality")
    high_quality_ids = {doc_id for doc_id, label in quality_labels.items() if label}
    first_text, second_text = sorted(
        {
            texts[doc_id]
            for doc_id in high_quality_ids
            if 3_000 < len(texts[doc_id]) < 5_000
        }
    )[:2]
    unique_text = " ".join(reversed(second_text.split()))
    injected_texts = {
        5_000: first_text,
        5_001: f"{first_text} Extra.",
        5_002: f"{unique_text} password=madeup12345",
        5_003: None,
    }
    stored_df = read_table(spark, data_dir, "documents")
    rows = [(*item, None, None, None) for item in injected_texts.items()]
    injected_df = table(rows * 2, stored_df.schema.toDDL())
    *cleaned_dfs, packed_df = run_stages(spark, stored_df.union(injected_df), data_dir)

    assert all(df.dtypes == stored_df.dtypes for df in cleaned_dfs)
    quality_filtered, language_filtered, deduplicated, redacted = (
        {row.doc_id: row for row in df.collect()} for df in cleaned_dfs
    )
    assert len(high_quality_ids - language_filtered.keys()) <= 0.01 * len(
        high_quality_ids
    )
    assert len(
        quality_filtered.keys() & quality_labels.keys() - high_quality_ids
    ) <= 0.1 * len(quality_labels.keys() - high_quality_ids)
    assert language_filtered.keys() & injected_texts.keys() == {5_000, 5_001, 5_002}
    assert deduplicated.keys() & injected_texts.keys() == {5_002}
    assert redacted[5_002].text == f"{unique_text} [SECRET]"
    assert all(row.n_chars == len(row.text) and row.lang for row in redacted.values())
    assert {
        row.doc_id for row in packed_df.select("doc_id").collect()
    } == deduplicated.keys()


def test_drops_texts_with_unknown_language(spark, table, data_dir):
    stored_df = read_table(spark, data_dir, "documents")
    rows = [(-1, text, None, None, None) for text in ("123 456", "中文 文字", None)]
    documents_df = stored_df.union(table(rows, stored_df.schema.toDDL()))
    assert (
        corpus_pipeline.keep_known_languages(spark, documents_df, data_dir)
        .filter("doc_id < 0")
        .isEmpty()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(
        spark, read_table(spark, data_dir, "documents").limit(0), data_dir
    ).isEmpty(), name


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, table, data_dir):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, None, prose(100_000, 0)]))
    rows = [(*item, None, None, None) for item in [*texts.items(), (None, "no id")]] * 2
    documents_df = table(
        rows, read_table(spark, data_dir, "documents").schema.toDDL()
    ).coalesce(2)
    documents_df = documents_df.selectExpr(
        "*", "1 AS component_id", "2 AS secrets", "3 AS length"
    )

    deduplicated = corpus_pipeline.keep_one_of_each_group(
        spark, documents_df, data_dir
    ).collect()
    assert sorted(row[:2] for row in deduplicated) == list(texts.items())
    redacted = corpus_pipeline.remove_secrets(spark, documents_df, data_dir).collect()
    assert Counter(row[:2] for row in redacted) == Counter(row[:2] for row in rows)
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, documents_df, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert sorted(row.doc_id for row in first_pieces) == list(texts)
    assert {row.length for row in first_pieces if not texts[row.doc_id]} == {1}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:2])
def test_classifiers_score_edge_case_rows_independently(
    spark, table, data_dir, name, stage
):
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    labels = read_column_by_doc_id(data_dir, "labels", "quality").items()
    high_quality_text = max(
        (texts[doc_id] for doc_id, label in labels if label), key=len
    )
    long_text = high_quality_text * (2**20 // len(high_quality_text))
    edge_case_rows = [
        (-1, high_quality_text),
        (-1, high_quality_text),
        (None, high_quality_text),
        (-2, long_text),
        (-3, ""),
        (-4, None),
    ]
    stored_df = read_table(spark, data_dir, "documents")
    documents_df = stored_df.union(
        table(
            [(*row, None, None, None) for row in edge_case_rows],
            stored_df.schema.toDDL(),
        )
    )
    filtered_df = stage(
        spark,
        documents_df.selectExpr("*", "0 AS predicted", "1 AS lang_pred"),
        data_dir,
    )
    id_counts = Counter(
        row.doc_id
        for row in filtered_df.filter("source IS NULL").select("doc_id").collect()
    )
    assert id_counts == {-1: 2, None: 1, -2: 1}, name


def test_run_leaves_no_secrets_in_shared_folder(spark, data_root, tmp_path):
    small_data_dir = data_root / "sf0.001"
    with_secrets_df = read_table(spark, str(small_data_dir), "documents").selectExpr(
        "* EXCEPT (text)", "text || ' password=madeup12345' AS text"
    )
    with_secrets_df.write.parquet(str(tmp_path / "documents.parquet"))
    (tmp_path / "labels.parquet").symlink_to(
        (small_data_dir / "labels.parquet").resolve()
    )
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(shared_dir.rglob("*.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 100
    for file in set(shared_dir.rglob("*.parquet")) - existing_files:
        assert "madeup12345" not in str(pq.ParquetFile(file).read().to_pylist())
