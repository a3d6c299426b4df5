"""The command line: train and score, score with a saved model, or run a single job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from creditcue.catalog import all_jobs
from creditcue.operators.boosting import QUICK, Boosting
from creditcue.operators.sampling import Sampling
from creditcue.plans.cleaning import BIN_COUNTS
from creditcue.plans.features import FeatureConfig
from creditcue.plans.run import Delivery, run_propensity, score_with_model
from creditcue.session import create_session
from creditcue.sources.extracts import CsvExtracts, ParquetExtracts
from creditcue.sources.keyless import KeylessExtracts
from creditcue.sources.store import StoredTable
from creditcue.timeline import RunMonths

_FORMATS = {
    "csv": CsvExtracts,
    "keyless-csv": KeylessExtracts,
    "parquet": ParquetExtracts,
}
_MONTH_OPTIONS = {
    "start": "the first month of the training window",
    "end": "the last month of the training window",
    "scoring": "the month to predict",
}
_BOOSTING_OPTIONS = {
    "step_size": float,
    "max_rounds": int,
    "patience": int,
    "expected_rounds": int,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("creditcue").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError) as exc:
        print(f"creditcue: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("input_dir", help="the folder with the five extracts")
    common_parser.add_argument(
        "out_dir", help="where stages and scores go; reuse it to restart a run"
    )
    common_parser.add_argument(
        "--format", choices=_FORMATS, default="csv", help="default: %(default)s"
    )
    for name, help_text in _MONTH_OPTIONS.items():
        month = getattr(RunMonths, name)
        common_parser.add_argument(
            f"--{name}", default=month, help=f"{help_text}; default: {month}"
        )

    parser = argparse.ArgumentParser(prog="creditcue", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", parents=[common_parser], help="train and score every customer"
    )
    run.add_argument(
        "--label", help="the month whose purchases are learnt; default: --end"
    )
    run.add_argument(
        "--seed", type=int, default=Sampling.seed, help="default: %(default)s"
    )
    run.add_argument(
        "--ratio", type=int, default=Sampling.ratio, help="non-purchases per purchase"
    )
    run.add_argument(
        "--quick", action="store_true", help="fit a few trees with large steps"
    )
    for name, arg_type in _BOOSTING_OPTIONS.items():
        help_text = f"default: {getattr(Boosting, name)}, or {getattr(QUICK, name)} with --quick"
        run.add_argument(f"--{name.replace('_', '-')}", type=arg_type, help=help_text)
    for name, count in BIN_COUNTS.items():
        option = f"--{name.replace('_', '-')}-bins"
        run.add_argument(option, type=int, default=count, help="default: %(default)s")
    run.add_argument(
        "--products",
        nargs="+",
        default=FeatureConfig.products,
        help="the products that the model sees, each a log column has_<product>",
    )
    run.set_defaults(command=_run_pipeline)

    score = subparsers.add_parser(
        "score", parents=[common_parser], help="score with a saved model"
    )
    score.add_argument(
        "--model", required=True, help="the model folder that `run` reported"
    )
    score.set_defaults(command=_run_scoring, label=None)

    job = subparsers.add_parser(
        "job", help="run one job over Parquet tables and store its result"
    )
    job.add_argument("name", choices=all_jobs(), metavar="name", help="see `jobs`")
    job.add_argument("data_dir", help="the folder with the tables")
    job.add_argument("out_dir", help="where the job's tables and its result go")
    job.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_pipeline(arguments: argparse.Namespace) -> None:
    overrides = {
        k: v
        for k, v in vars(arguments).items()
        if k in _BOOSTING_OPTIONS and v is not None
    }
    boosting = replace(QUICK if arguments.quick else Boosting(), **overrides)
    months = _build_run_months(arguments)
    source = _create_source(arguments)
    bin_counts = {name: getattr(arguments, f"{name}_bins") for name in BIN_COUNTS}
    _print_report(
        run_propensity(
            source,
            arguments.out_dir,
            months,
            arguments.seed,
            ratio=arguments.ratio,
            boosting=boosting,
            features=FeatureConfig(bin_counts, arguments.products),
        )
    )


def _run_scoring(arguments: argparse.Namespace) -> None:
    months = _build_run_months(arguments)
    source = _create_source(arguments)
    _print_report(score_with_model(source, arguments.model, arguments.out_dir, months))


def _run_job(arguments: argparse.Namespace) -> None:
    spark = create_session()
    job = all_jobs()[arguments.name]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    options = {"out_dir": arguments.out_dir} if accepts_out_dir else {}
    table = StoredTable(spark, f"{arguments.out_dir}/results/{arguments.name}")
    table.write(job(spark, arguments.data_dir, **options)).show(10)
    print(f"result: {table.require().path}")


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _create_source(arguments: argparse.Namespace) -> ParquetExtracts:
    return _FORMATS[arguments.format](create_session(), arguments.input_dir)


def _build_run_months(arguments: argparse.Namespace) -> RunMonths:
    label_month = arguments.label or arguments.end
    return RunMonths(arguments.start, arguments.end, label_month, arguments.scoring)


def _print_report(result: Delivery) -> None:
    print(f"scores: {result.scores_dir}")
    print(f"model: {result.model_dir}")
    print(f"mean held-out log loss: {result.mean_log_loss:.5f}")
