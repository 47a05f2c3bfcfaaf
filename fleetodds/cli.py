"""Score fleet insurance policies for claim risk, and check and monitor their data."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from fleetodds import catalog
from fleetodds.errors import DataError
from fleetodds.plans import deliveries
from fleetodds.plans.profile import run_profiler
from fleetodds.plans.prototype import DEFAULT_SEED, run_prototype
from fleetodds.plans.quality import enforce_input_gate
from fleetodds.plans.scorer import run_scorer
from fleetodds.session import build_session
from fleetodds.settings import DEFAULTS, Settings
from fleetodds.sources.folders import child
from fleetodds.sources.sinks import overwrite_table

_MAX_DISPLAY_ROWS = 200

_ARGUMENT_HELP = {
    "train": "labelled policy lines: headed CSV, Parquet or table:<name>",
    "score": "policy lines to be scored, in any of the same forms",
    "deliveries": "folder of delivered CSV files",
    "model": "folder of a saved model",
    "output": "folder to write results into",
    "data_dir": "folder with the input tables as <name>.parquet",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a ``DataError``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fleetodds").setLevel(logging.INFO)
    try:
        args.command(args)
    except DataError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _check(args: argparse.Namespace) -> None:
    """Validate both inputs, and fail on any issue that would block scoring."""
    enforce_input_gate(build_session(), args.train, args.score)
    print("all checks passed")


def _score(args: argparse.Namespace) -> None:
    """Tune, test and refit the model, and write a claim probability for every policy."""
    settings = Settings(args.validation_cutoff, args.test_cutoff, tuple(args.c))
    spark = build_session()
    run = run_scorer(
        spark, args.train, args.score, args.output, settings, args.quarantine
    )
    print(
        f"chose C = {run.model.c:g}; held-out ROC AUC {run.record['test_roc_auc']:.4f}"
    )


def _profile(args: argparse.Namespace) -> None:
    """Write claim rates, correlations, distributions and missingness of the raw inputs."""
    profile_df = run_profiler(build_session(), args.train, args.score, args.output)
    profile_df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _prototype(args: argparse.Namespace) -> None:
    """Run the baseline prototype and write its predicted class labels."""
    run_prototype(build_session(), args.train, args.score, args.output, args.seed)


def _load_deliveries(args: argparse.Namespace) -> None:
    """Load delivered CSV files into a typed table, and quarantine malformed lines."""
    spark = build_session()
    lines_df = deliveries.read_delivery_lines(spark, args.deliveries)
    loaded_df = deliveries.load_deliveries(spark, lines_df, args.output)
    rejected_df = deliveries.quarantine_lines(spark, lines_df, args.output)
    print(
        f"now holding {loaded_df.count()} policy rows and {rejected_df.count()} rejected lines"
    )


def _score_deliveries(args: argparse.Namespace) -> None:
    """Use a saved model to score the delivered files that pass validation."""
    scores = deliveries.score_deliveries(
        build_session(), args.model, args.deliveries, args.output
    )
    print(f"scored {scores.count()} lines")


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in catalog.jobs().items()
    }
    print("\n".join(f"{name:32}{summary}" for name, summary in summaries.items()))


def _run(args: argparse.Namespace) -> None:
    """Run a job on a data directory and show the first rows of its result."""
    job = catalog.jobs()[args.job]
    writes_output = "output_dir" in inspect.signature(job).parameters
    result = job(
        build_session(),
        args.data_dir,
        **({"output_dir": args.output} if writes_output else {}),
    )
    if args.output and not writes_output:
        result = overwrite_table(result, child(args.output, args.job))
    result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetodds", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return subparser

    add_command("check", _check, "train", "score")
    score = add_command("score", _score, "train", "score", "output")
    score.add_argument(
        "--quarantine", action="store_true", help="set faulty rows aside and go on"
    )
    for option, default in (
        ("--validation-cutoff", DEFAULTS.validation_cutoff),
        ("--test-cutoff", DEFAULTS.test_cutoff),
    ):
        score.add_argument(
            option, type=date.fromisoformat, default=default, metavar="YYYY-MM-DD"
        )
    score.add_argument(
        "--c", type=float, nargs="+", default=DEFAULTS.c_grid, help="values to try"
    )
    add_command("profile", _profile, "train", "score", "output")
    prototype = add_command("prototype", _prototype, "train", "score", "output")
    prototype.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="of the random split"
    )
    add_command("load-deliveries", _load_deliveries, "deliveries", "output")
    add_command("score-deliveries", _score_deliveries, "model", "deliveries", "output")
    add_command("jobs", _jobs)
    run = add_command("run", _run)
    run.add_argument(
        "job", choices=catalog.jobs(), metavar="job", help="see the jobs command"
    )
    run.add_argument("data_dir", help=_ARGUMENT_HELP["data_dir"])
    run.add_argument("--output", help=_ARGUMENT_HELP["output"])
    return parser
