"""Write a corpus report as a table: ``python -m hailgrid.llm <report> --data-dir data --output out``."""

import argparse
from collections.abc import Sequence

from hailgrid.llm import queries
from hailgrid.session import build_session
from hailgrid.sources.tables import replace_results

REPORTS = {
    report.__name__: report
    for report in (
        queries.token_counts,
        queries.stored_token_ids,
        queries.bpe_round_trip,
        queries.predicted_languages,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.personal_data,
        queries.nearest_embeddings,
        queries.benchmark_overlap,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    epilog = "\n".join(
        f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        "hailgrid.llm",
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of those below"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds each table as <table>.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the runs of the report"
    )
    options = parser.parse_args(argv)
    replace_results(
        REPORTS[options.report](build_session(), options.data_dir),
        options.output,
        options.report,
    )


if __name__ == "__main__":
    main()
