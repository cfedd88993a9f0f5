"""Run one of the corpus operators over a data folder: `python -m tillbook.llm --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import build_session

RUNS = {
    query.__name__: query
    for query in (
        queries.language_model_scores,
        queries.warc_round_trip,
        queries.source_mix,
        queries.document_shards,
        queries.token_round_trip,
        queries.simhash_duplicates,
        queries.embedding_duplicates,
        queries.document_languages,
        queries.license_findings,
        queries.benchmark_leaks,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillbook.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in RUNS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=RUNS, metavar="name")
    parser.add_argument(
        "--data", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of printing some",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    result = RUNS[args.name](spark or build_session(args.master), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
