"""Command-line entry point: ``python -m pointfold CSV_PATH OUTPUT [K [STRIDE]]``."""

import argparse
from collections.abc import Sequence

from pointfold.application import cluster_csv
from pointfold.functions.distances import METRICS
from pointfold.operators.lloyd import UNTIL_CONVERGED, StoppingCriteria
from pointfold.session import build_session, enable_progress_logging
from pointfold.sources.results import write_listing
from pointfold.sources.trip_csv import PICKUP_FIELDS


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 1"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pointfold",
        description="Cluster the rows of CSV files with k-means.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    add = parser.add_argument
    add(
        "csv_path",
        help="a CSV file, a folder of them or a glob; each starts with a header",
    )
    add("output", help="folder for the points, the model and the labelled points")
    add(
        "k",
        nargs="?",
        type=_positive_int,
        default=10,
        help="number of starting centres",
    )
    add(
        "stride",
        nargs="?",
        type=_positive_int,
        default=1,
        help="cluster only every n-th row",
    )
    add(
        "--fields",
        nargs="+",
        type=int,
        default=PICKUP_FIELDS,
        help="feature positions, from 0",
    )
    add("--metric", choices=METRICS, default="euclidean", help="distance measure")
    add("--seed", type=int, default=42, help="seed of the starting centres")
    add(
        "--max-iterations",
        type=_positive_int,
        default=UNTIL_CONVERGED.max_iterations,
        help="limit",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on an invalid row instead of skipping it",
    )
    add(
        "--listing",
        action="store_true",
        help="also list each point beside its centre as text",
    )
    add(
        "--snapshots",
        action="store_true",
        help="keep the model and labelled points of every iteration",
    )
    add(
        "--resume",
        action="store_true",
        help="continue from the last iteration stored in OUTPUT",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    enable_progress_logging()
    result = cluster_csv(
        build_session(),
        args.csv_path,
        args.output,
        args.k,
        args.stride,
        positions=args.fields,
        metric=args.metric,
        stopping=StoppingCriteria(args.max_iterations),
        seed=args.seed,
        strict=args.strict,
        snapshots=args.snapshots,
        resume=args.resume,
    )
    if args.listing:
        write_listing(
            result.labelled, result.fit.model.renumbered(), "point_id", args.output
        )


if __name__ == "__main__":
    main()
