"""Tests for the built-in corpus queries, checking their output on the sample tables against expected results."""

import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import create_documents_df
from tests.shops import get_sample_shop_dir
from tests.streams import drop_shuffle_files
from tillbook.llm import queries
from tillbook.llm.__main__ import RUNS, main

# License notices that occur in the sample documents, mapped to their license IDs.
NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def table(name: str) -> list[dict]:
    return pq.read_table(
        os.path.join(get_sample_shop_dir("sf0.01"), f"{name}.parquet")
    ).to_pylist()


@pytest.fixture(scope="module")
def docs():
    return {row["doc_id"]: row for row in table("documents")}


@pytest.fixture(scope="module")
def result(spark):
    """Look up a query's result on the sample data. Queries run concurrently, as each mostly waits on Spark planning."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(query, spark.newSession(), get_sample_shop_dir("sf0.01"))
            for query in RUNS.values()
        }
        yield lambda query: futures[query].result()


def in_fold_zero(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


def test_language_model_beats_unigram_baseline_on_held_out_documents(result, docs):
    rows = collect_dicts(result(queries.language_model_scores))
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(docs) and {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in docs if in_fold_zero(doc_id, 10)
    }
    assert sum(row["score"] for row in held_out) > 0.95 * sum(
        row["base_score"] for row in held_out
    )


def assert_matches_sql(actual_df, sql: str, table_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(os.path.join(data_dir, f"{table_name}.parquet"))
        )
        expected = connection.sql(sql).to_arrow_table()
    assert actual_df.columns == expected.column_names
    assert_same_rows(collect_sorted_tuples(actual_df), collect_sorted_tuples(expected))


def test_warc_round_trip_preserves_all_pages(spark, tmp_path):
    pages = [(3, None, "é"), (2, "u", "é"), (4, "u", None), (5, "u", "")]
    create_documents_df(
        spark, pages, "page_id long, url string, html string"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    for data_dir in get_sample_shop_dir("sf0.01"), str(tmp_path):
        assert_matches_sql(
            queries.warc_round_trip(spark, data_dir),
            queries.WARC_ROUND_TRIP_SQL,
            "pages",
            data_dir,
        )


def test_source_mix_is_within_tolerance_of_targets(result, docs):
    rows = collect_dicts(result(queries.source_mix))
    words_by_source = Counter()
    for row in rows:
        words_by_source[row["source"]] += row["taken"]
        assert (
            row["taken"]
            == row["copies"] * len(docs[row["doc_id"]]["text"].split())
            <= 3 * row["size"]
        )
    assert len(rows) == len(docs) and words_by_source == pytest.approx(
        {row["source"]: row["target"] for row in rows}, rel=0.1
    )


def test_each_document_is_assigned_to_one_shard(result, docs):
    rows = collect_sorted_tuples(result(queries.document_shards))
    assert (
        sorted(row[0] for row in rows) == sorted(docs)
        and len({row[2] for row in rows}) == queries.N_SHARDS
    )


def test_token_round_trip_preserves_token_ids(result, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected, start = [], 0
    for doc_id in sorted(docs):
        token_ids = np.array(
            [*tokenizer.encode(docs[doc_id]["text"], add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert sorted(collect_sorted_tuples(result(queries.token_round_trip))) == expected


def test_identical_texts_share_fingerprint_and_group(result, docs):
    rows = collect_sorted_tuples(result(queries.simhash_duplicates))
    n_distinct_texts = len({doc["text"] for doc in docs.values()})
    assert (
        len({(docs[doc_id]["text"], *rest) for doc_id, *rest in rows})
        == n_distinct_texts
        < len(rows)
    )
    assert all(
        f"{int(fingerprint, 16):016x}" == fingerprint and group <= doc_id
        for doc_id, fingerprint, group in rows
    )


def test_embedding_duplicates_match_reference_sql(spark, tmp_path):
    vectors = [(9 - i, [1.0, i / 7], 1) for i in range(5)] + [
        (1, None, 1),
        (2, [1.0, None], 1),
        (3, [0.0, 0.0], 1),
    ]
    ddl = "vec_id long, embedding array<float>, label int"
    create_documents_df(spark, vectors, ddl).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    for data_dir in get_sample_shop_dir("sf0.01"), str(tmp_path):
        actual_df = queries.embedding_duplicates(spark, data_dir)
        assert_matches_sql(
            actual_df, queries.EMBEDDING_DUPLICATES_SQL, "embeddings", data_dir
        )


def test_language_detection_is_accurate_on_held_out_documents(result, docs):
    held_out = [
        row
        for row in collect_dicts(result(queries.document_languages))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in docs if in_fold_zero(doc_id, 5)
    }
    assert (
        np.mean([row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out])
        >= 0.98
    )


def test_license_findings_match_known_notices(result, docs):
    rows = collect_dicts(result(queries.license_findings))
    expected = {
        (doc_id, license_id)
        for doc_id, doc in docs.items()
        for notice, license_id in NOTICES.items()
        if notice in doc["text"]
    }
    assert (
        {(row["doc_id"], row["license"]) for row in rows if row["license"]}
        == expected
        != set()
    )
    assert {row["doc_id"] for row in rows} == docs.keys()


def test_benchmark_leaks_match_substring_search(result, docs):
    expected = {
        (doc_id, item["item_id"])
        for item in table("benchmark")
        for doc_id in docs
        if item["text"] in docs[doc_id]["text"]
    }
    assert (
        {row[:2] for row in collect_sorted_tuples(result(queries.benchmark_leaks))}
        == expected
        != set()
    )


def test_results_are_unchanged_when_recomputed_after_shuffle_loss(spark, result):
    result_dfs = [result(query) for query in RUNS.values()]
    original_results = [df.collect() for df in result_dfs]
    drop_shuffle_files(spark)
    for df, expected in zip(result_dfs, original_results):
        assert_same_rows(df.collect(), expected)


def test_cli_runs_query_by_name(spark, tmp_path):
    main(
        [
            "benchmark_leaks",
            "--data",
            get_sample_shop_dir("sf0.01"),
            "--output",
            str(tmp_path / "leaks"),
        ],
        spark,
    )
    assert pq.read_table(tmp_path / "leaks").num_rows > 0
