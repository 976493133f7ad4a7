"""Run a corpus query on a folder of tables and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from moodwire.llm import queries
from moodwire.plans.lineage import remove_work_folders
from moodwire.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.warc_round_trip,
    queries.document_languages,
    queries.exact_duplicates,
    queries.simhash_components,
    queries.nearest_neighbours,
    queries.source_mixture,
    queries.balanced_shards,
    queries.bpe_round_trip,
    queries.token_file_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the selected query and write its result."""
    parser = argparse.ArgumentParser("moodwire.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        subparser.add_argument(
            "--target", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"moodwire {args.query.__name__}"
    )
    try:
        args.query(spark, args.data).write.parquet(args.target)
    finally:
        remove_work_folders(spark)


if __name__ == "__main__":
    main()
