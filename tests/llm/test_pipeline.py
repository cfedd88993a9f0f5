import random
from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

_rng = random.Random(0)
BENCHMARK_ITEM = generate_text(_rng, 30)
CLEAN_DOCS = [
    (n, generate_text(_rng, 600, lang), lang, f"source {n % 5}")
    for n, lang in enumerate([*SYLLABLES] * 15)
]
DIRTY_DOCS = [
    (100, *CLEAN_DOCS[3][1:]),
    (101, f"{CLEAN_DOCS[4][1]} more", *CLEAN_DOCS[4][2:]),
    (102, f"{generate_text(_rng, 200)} {BENCHMARK_ITEM.title()}.", "en", "web"),
]


def write_tables(spark, data_dir, rows) -> str:
    create_documents_df(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    create_documents_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_tables(
        spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS + make_edge_case_documents()
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    id_counts = [Counter(row.doc_id for row in docs.select("doc_id").collect())]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))

    raw, identified, deduplicated, decontaminated, mixed, tokenized = id_counts
    assert (
        {901, 902, 903, 907, None}
        <= (raw - identified).keys()
        <= {901, 902, 903, 904, 905, 907, -908, None}
    )
    assert identified - deduplicated == {100: 1, 101: 1, 900: 1}
    assert deduplicated - decontaminated == {102: 1}
    assert (
        mixed.keys() < decontaminated.keys()
        and max(mixed[doc_id] for doc_id, *_ in CLEAN_DOCS) == 3
    )
    assert tokenized == mixed
    rows = docs.orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS[:1]])
def test_pipeline_handles_empty_table_or_single_document(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows), str(tmp_path / "tokens")
    )
    assert len(list(tmp_path.glob("tokens/blocks/*.pfor"))) == len(rows)
    assert result_df.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ] and result_df.count() == len(rows)
