"""Queries that apply the corpus operators to the tables in a data directory, using production settings.

The tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `embeddings` (vec_id,
embedding, label) and `benchmark` (item_id, text). Output files are written to the cluster's shared directory.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.embeddings import group_similar_embeddings
from tillbook.llm.language_id import fit_identifier, identify_languages
from tillbook.llm.language_model import score_documents
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.mixing import SourceMix, word_count
from tillbook.llm.sharding import shard_names, write_shards
from tillbook.llm.simhash import simhash_groups
from tillbook.llm.token_files import read_tokens, write_tokens
from tillbook.llm.tokenizing import WordEncoder
from tillbook.llm.warc import extract_page_id, read_warc, write_warc
from tillbook.session import truncate_lineage, new_work_folder
from tillbook.sources.tables import get_table_path

SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 64
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def held_out(n_folds: int) -> Column:
    """Return whether the document is in the fold excluded from training. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a Pitman-Yor model trained on 90% of the corpus."""
    scores_df = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~held_out(10)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores_df.selectExpr("doc_id", "NOT learned AS held_out", *metric_cols)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read the records back."""
    output_dir = new_work_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_warc(spark, output_dir, strict=True).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + 10 * (i // 8), 10))::BIGINT >> (35 - 5 * (i % 8))) & 31)]
        FOR i IN range(32)], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word and copy counts, along with its source's size and target."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    row_id = F.monotonically_increasing_id().alias("row_id")
    sizes_df = truncate_lineage(
        docs_df.select(row_id, "doc_id", "source", word_count().alias("size"))
    )
    mix = SourceMix(sizes_df, SOURCE_WEIGHTS)
    copy_counts_df = (
        mix.repeat(sizes_df)
        .groupBy("row_id")
        .agg(F.sum("size").alias("taken"), F.count("*").alias("copies"))
    )
    mixed_df = (
        mix.targets(sizes_df)
        .join(copy_counts_df, "row_id", "left")
        .fillna(0, ["taken", "copies"])
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards and return each document's slot and shard assignment."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return write_shards(
        docs_df, new_work_folder(spark, "shards"), shard_names(N_SHARDS)
    ).select("doc_id", "slot", "shard")


def tokenize_round_trip(
    docs_df: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs_df` to token files, read them back and return each document's offset, token count and checksum."""
    spark = docs_df.sparkSession
    encoder = WordEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    output_dir = output_dir or new_work_folder(spark, "tokens")
    write_tokens(docs_df, output_dir, encoder, END_ID)
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids and return a per-document summary of the files."""
    return tokenize_round_trip(read_corpus_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and its near-duplicate group."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END),
reached(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a classifier trained on the labels of 80% of the corpus."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs_df, fit_identifier(docs_df.filter(~held_out(5)))
    )
    return predictions_df.select("doc_id", held_out(5), "lang_pred", "score", "family")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license finding. Documents with no findings get one row with null finding columns."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", F.inline_outer("findings")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document span that matches a benchmark item. Uncontaminated documents are omitted."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
