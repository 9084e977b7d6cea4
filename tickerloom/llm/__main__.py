"""Apply one corpus operator to a folder of tables, and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickerloom.llm import queries
from tickerloom.session import build_session

_QUERIES = [
    queries.rule_verdicts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.source_mix,
    queries.shard_assignments,
    queries.stored_tokens,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("folder", help="the folder of input tables")
        subparser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
