"""Tests for the jobs on the sample tables and the pipeline on a synthetic corpus."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import cycle
from random import Random

import duckdb
import pytest

import corpus_pipeline
from blotter.llm import jobs
from blotter.sql_definitions import build_query
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(sample_corpus):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{sample_corpus}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return dict(tables.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "archive_pages",
        "benchmark_contamination",
        "near_duplicate_groups",
        "nearest_vectors",
    ],
)
def test_job_matches_sql_definition(spark, sample_corpus, tables, name):
    result_df = getattr(jobs, name)(spark, sample_corpus)
    expected = tables.sql(build_query(name))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


@pytest.mark.parametrize("name", ["archive_pages", "near_duplicate_groups"])
def test_job_is_deterministic_under_stage_recomputation(
    spark, sample_corpus, tables, vanishing_shuffles, name
):
    assert_rows_equal(
        getattr(jobs, name)(spark, sample_corpus),
        tables.sql(build_query(name)).fetchall(),
    )


def test_shard_manifest_covers_every_document(spark, sample_corpus, texts):
    rows = jobs.shard_documents(spark, sample_corpus).collect()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in encoded.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(row.grown_shard in (row.shard, 16) for row in rows)


def test_mix_sources_upsamples_to_150_percent_of_word_count(
    spark, sample_corpus, texts
):
    rows = jobs.mix_sources(spark, sample_corpus).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, len(text.split())) for doc_id, text in texts.items()],
    )
    total_words = sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * total_words
    )
    assert sum(row.taken for row in rows) == pytest.approx(1.5 * total_words, rel=0.02)
    assert all(row.taken <= 2 * row.size for row in rows)


def test_detect_pii_spans_reports_plain_pii_without_false_positives(
    spark, sample_corpus, texts
):
    rows = jobs.detect_pii_spans(spark, sample_corpus).collect()
    assert {row.doc_id: row.n_email for row in rows} == {
        doc_id: text.count("@") for doc_id, text in texts.items()
    }
    for row in rows:
        assert (row.n_disguised, row.base_sha256) == (
            0,
            sha256(row.spans.encode()).hexdigest(),
        )
        expected_types = [
            pii_type for pii_type in jobs.PII_TYPES for _ in range(row[f"n_{pii_type}"])
        ]
        assert re.findall(r"(\w+):\d+:\d+", row.spans) == expected_types


def test_scan_licences_detects_sample_notices_without_false_positives(
    spark, sample_corpus, texts
):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
    }
    keywords["proprietary"] = "rights reserved"
    expected = [
        (doc_id, ",".join(f for f in keywords if keywords[f] in text))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        jobs.scan_licences(spark, sample_corpus).select("doc_id", "licences"), expected
    )


def write_corpus(
    spark,
    data_dir,
    doc_rows: list[tuple],
    label_rows: list[tuple],
    benchmark_rows: list[tuple],
) -> str:
    sources = cycle(["a", "b", None])
    rows = [
        (doc_id, text, None, next(sources), len(text) if text else None)
        for doc_id, text in doc_rows
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", label_rows).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_resumes_from_checkpoints(
    spark, tmp_path, monkeypatch
):
    rng = Random(1)
    clean = [(i, generate_text(rng, 100)) for i in range(90)]
    item_text = generate_text(rng, 15)
    low_quality = [(i, f"{generate_text(rng, 1)} " * 100) for i in range(100, 130)]
    duplicates = [(200, clean[0][1]), (201, f"{clean[1][1]} more"), clean[2]]
    edge_cases = [
        (None, generate_text(rng, 100)),
        (300, None),
        (301, ""),
        (302, generate_text(rng, 50_000, 10**6)),
    ]
    doc_rows = [
        *clean,
        *low_quality,
        *duplicates,
        *edge_cases,
        (400, f"{generate_text(rng, 90)} {item_text}"),
    ]
    label_rows = [
        (doc_id, int(not 100 <= doc_id < 130))
        for doc_id, _ in doc_rows
        if doc_id is not None
    ]
    data_dir = write_corpus(spark, tmp_path, doc_rows, label_rows, [(1, item_text)])
    work_dir = tmp_path / "work"

    sharded_rows = corpus_pipeline.run(spark, data_dir, str(work_dir)).collect()
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, (range(100, 130), [2, 200, 201], [400])
    ):
        output_df = spark.read.parquet(str(next(work_dir.glob(f"{stage_name}-*"))))
        assert output_df.dtypes == input_df.dtypes
        assert_rows_equal(
            input_df.exceptAll(output_df).select("doc_id"), zip(dropped_ids)
        )
        input_df = output_df
    assert set(Counter(row.doc_id for row in sharded_rows).values()) == {1, 2}
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    corpus_pipeline.main(
        [data_dir, str(tmp_path / "shards"), "--work-dir", str(work_dir)]
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "shard", "slot", "text"
    )
    assert_rows_equal(
        stored_df, [(row.shard, row.slot, row.text) for row in sharded_rows]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
