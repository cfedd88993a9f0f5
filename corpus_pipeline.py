"""Pipeline that turns raw documents into token files for training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the data
directory. Every stage except the last preserves its input columns, including any extra ones. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.language_id import fit_identifier, filter_by_language
from tillbook.llm.mixing import mix_sources
from tillbook.llm.queries import (
    SOURCE_WEIGHTS,
    held_out,
    read_corpus_table,
    tokenize_round_trip,
)
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.session import new_work_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches no labelled language. A null `lang` is allowed."""
    return filter_by_language(docs, fit_identifier(docs.filter(~held_out(5))))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null ids sort last; identical rows are deduplicated."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each row 0 to 3 times with the same id. Null counts as a source."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files and return an index of their contents.

    A null text is encoded as just the end-of-text token.
    """
    return tokenize_round_trip(docs, token_folder)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared folder.

    Token files are written to `token_folder`, which must be new or empty, or to the shared folder by default.
    """
    work_dir = new_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"token_folder": token_folder} if stage is write_token_ids else {}
        )
        result_df = stage(spark, docs, sf_dir, **stage_kwargs)
        result_df.write.parquet(f"{work_dir}/{name}", compression="zstd")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs
