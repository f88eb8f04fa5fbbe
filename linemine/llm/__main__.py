"""Run a predefined query and save its result: ``python -m linemine.llm <query> <tables> <output>``."""

import argparse
from collections.abc import Sequence

from linemine.llm import queries
from linemine.session import get_session
from linemine.sinks.tables import write_table

QUERIES = (
    queries.quality_scores,
    queries.document_languages,
    queries.toxicity_scores,
    queries.perplexities,
    queries.url_verdicts,
    queries.duplicate_groups,
    queries.embedding_groups,
    queries.benchmark_leaks,
    queries.packed_pieces,
    queries.curve_shards,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="linemine.llm", description="Prepare a text corpus."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("tables", help="folder of Parquet tables")
    parser.add_argument("output", help="folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = get_session(f"linemine {args.query}")
    write_table(queries_by_name[args.query](spark, args.tables), args.output)


if __name__ == "__main__":
    main()
