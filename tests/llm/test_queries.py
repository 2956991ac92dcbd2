"""Test the corpus reports and pipeline on sample tables and on tables with injected test cases."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from tallymart.llm import queries, query_sql
from tallymart.llm.tables import CORPUS_TABLES, read_corpus_table
from tallymart.sources.filesystem import HadoopFileSystem
from tallymart.sources.scratch import get_checkpoint_folder, staged
from tests.llm.support import (
    collect_by_id,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.compare import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.contamination_report, query_sql.CONTAMINATION_SQL),
        (queries.archived_pages, query_sql.ARCHIVED_PAGES_SQL),
        (queries.duplicate_groups, query_sql.DUPLICATE_GROUPS_SQL),
        (queries.best_matches, query_sql.BEST_MATCHES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_report_matches_reference_sql(spark, medium_tables, query, sql):
    assert_matches_sql(query(spark, medium_tables), medium_tables, sql)


def test_packed_pieces_cover_all_token_ids(spark, medium_tables):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)
    )
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in read_table_rows(
            medium_tables, "documents", "doc_id", "text"
        )
    }
    next_offsets = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(queries.packed_pieces(spark, medium_tables).collect()):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            next_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.offset + piece.length <= piece.tier <= 2048
        next_offsets[piece.doc_id] += piece.length
    assert next_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_detects_toxicity_in_held_out_documents(spark, medium_tables):
    folder = str(Path(medium_tables).with_name("sf0.1"))
    labels = dict(read_table_rows(folder, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scores
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) > 0.9
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) < 0.01


# The email address, password and insult are synthetic test data.
PASSAGE = generate_text(1, 30)
PLAIN = generate_text(2, 700)
INJECTED_DOCUMENTS = {
    1000: PLAIN,
    1001: f"{PLAIN} again",
    1002: f"{PASSAGE} {generate_text(3, 50)}",
    1003: f"{generate_text(4, 700)} {PASSAGE}",
    1004: "é a@b.example token=abcdef. CC BY-NC, all rights reserved",
    1005: f"nitwit {generate_text(5, 20)} nitwit",
    1006: None,
    1007: "",
    None: "no id",
}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    examples = {
        n: generate_text(10 + n, 20) + (" nitwit" if n % 5 == 0 else "")
        for n in range(200)
    }
    texts = [
        *examples.items(),
        *INJECTED_DOCUMENTS.items(),
        (1000, PLAIN),
        (1008, generate_text(6, 300_000)),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (n, text, None, "web", text and len(text) or 0) for n, text in texts
        ],
        labels=[(n, 1, int(n % 5 == 0)) for n in examples],
        benchmark=[(1, PASSAGE)],
        pages=[(1, "http://a.net/es/1", None), (2, "http://casino.org/", None)],
    )


def test_reports_detect_injected_cases(spark, planted):
    def get_report_values(query):
        return tuple(query(spark, planted).where("doc_id = 1004").first())[1:]

    def with_digest(spans):
        return hashlib.sha256(spans.encode()).hexdigest(), spans

    assert get_report_values(queries.personal_data_report) == (
        1,
        0,
        0,
        0,
        *with_digest("email:2:13"),
    )
    assert get_report_values(queries.secret_report) == (
        1,
        0,
        0,
        *with_digest("assign:14:27"),
    )
    labels = ("cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert get_report_values(queries.license_report) == (12, 2, 6, 9, *labels, 1.0)
    assert sorted(map(tuple, queries.url_verdicts(spark, planted).collect())) == [
        (1, "a.net", "/es/1", "net/es/", "block", None),
        (2, "casino.org", "/", None, "block", "^casino^"),
    ]


@pytest.mark.parametrize(
    "query",
    [queries.personal_data_report, queries.license_report, queries.url_verdicts],
)
def test_native_report_plans_avoid_python_execution_and_cross_joins(
    spark, planted, query, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    staged(query(spark, planted))
    assert len(plans) > 1
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


def test_each_stage_drops_or_modifies_only_expected_documents(spark, planted):
    docs_df = with_conflicting_columns(read_corpus_table(spark, planted, "documents"))
    expected_dtypes = docs_df.dtypes
    dropped_ids = []
    changed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = collect_by_id(docs_df, "text")
        docs_df = staged(stage(spark, docs_df, planted))
        after = collect_by_id(docs_df, "text")
        assert docs_df.dtypes == expected_dtypes
        dropped_ids.append(before.keys() - after.keys())
        changed_ids.append(
            {doc_id for doc_id in after if after[doc_id] != before[doc_id]}
        )
    assert dropped_ids == [{*range(0, 200, 5), 1005}, {1001}, {1002}, set()]
    assert changed_ids == [set(), set(), {1003}, {1004}]
    assert docs_df.count() == len(after)
    assert collect_by_id(docs_df, "n_chars") == {
        doc_id: len(text or "") for doc_id, text in after.items()
    }
    assert (
        collect_by_id(corpus_pipeline.pack(spark, docs_df, planted), "start").keys()
        == after.keys()
    )


def test_pipeline_cleans_up_staged_data_on_empty_tables(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert not HadoopFileSystem(spark, get_checkpoint_folder(spark)).glob(
        f"{get_checkpoint_folder(spark)}/corpus-*"
    )
    assert pieces_df.count() == 0
    assert dict(pieces_df.dtypes)["doc_id"] == CORPUS_TABLES["documents"]["doc_id"]
