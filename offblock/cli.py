"""Command-line interface with one subcommand per stage, plus `run` to run any job or report by name."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock import plans, reports, streaming
from offblock.functions.draws import SAMPLE_PCTS
from offblock.models.families import FAMILIES, Family
from offblock.plans import cleaning, preparation, studies, training
from offblock.sources import files
from offblock.sources.deliveries import YEARS
from offblock.sources.ledger import Ledger
from offblock.sources.tables import table_path
from offblock.workspace import Workspace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs and reports by name: public functions that require only `spark` and `data_dir`."""
    jobs = {}
    for package in (plans, reports, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session or creating a new one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_jobs().items():
            print(f"{name:31}{inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"offblock {args.command}").config(
        "spark.ui.enabled", "false"
    )
    result = args.handler(Workspace.at(builder.getOrCreate(), args.root), args)
    if not isinstance(result, DataFrame):
        print(json.dumps(result, indent=1))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=40)


def _clean(workspace: Workspace, args: argparse.Namespace) -> dict:
    data_dir = _resolve_data_dir(workspace, args)
    if args.infer_types:
        return cleaning.clean_inferred_stage(workspace, data_dir)
    if files.exists(workspace.spark, table_path(data_dir, "flights")):
        return cleaning.clean_parquet_stage(workspace, data_dir)
    return cleaning.clean_csv_stage(
        workspace, data_dir, args.years, args.skip_unreadable
    )


def _prepare(workspace: Workspace, args: argparse.Namespace) -> dict:
    return preparation.prepare_stage(
        workspace, keep_extra=args.keep_extra, time_of_day_from=args.time_of_day_from
    )


def _train(workspace: Workspace, args: argparse.Namespace) -> list[dict]:
    options = {
        "resume": args.resume,
        "overlap": not args.one_at_a_time,
        "partitions": args.partitions,
    }
    return training.train_stage(
        workspace, args.pct, args.executors, _selected_families(args), **options
    )


def _study(workspace: Workspace, args: argparse.Namespace) -> list[dict]:
    options = {"overlap": not args.one_at_a_time, "partitions": args.partitions}
    return studies.train_all_sizes(
        workspace, args.executors, _selected_families(args), **options
    )


def _roll_back(workspace: Workspace, args: argparse.Namespace) -> dict:
    (family,) = _selected_families(args)
    return training.roll_back(training.Run(workspace, family, args.pct, args.executors))


def _history(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    return (
        Ledger(workspace.spark, workspace.root)
        .history()
        .orderBy(F.desc("commit"), "run_key")
    )


def _all(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    data_dir = _resolve_data_dir(workspace, args)
    return studies.monthly_files_to_results(
        workspace.spark, data_dir, workspace.root, _selected_families(args)
    )


def _run(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.name]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in (("root", workspace.root), ("every", args.every))
        if name in job_params
    }
    return job(workspace.spark, args.data, **options)


def _resolve_data_dir(workspace: Workspace, args: argparse.Namespace) -> str:
    default_dir = workspace.path("data")
    return args.data or (
        default_dir if files.is_folder(workspace.spark, default_dir) else workspace.root
    )


def _selected_families(args: argparse.Namespace) -> list[Family]:
    return [family for family in FAMILIES if family.name in args.models]


def _build_parser() -> argparse.ArgumentParser:
    def make_parent() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    root = make_parent()
    data = make_parent()
    models = make_parent()
    tuning = make_parent()
    output = make_parent()
    root.add_argument(
        "--root", required=True, help="folder for tables, models and the ledger"
    )
    data.add_argument(
        "--data", help="folder with the input (default: ROOT/data, or else ROOT)"
    )
    family_names = [family.name for family in FAMILIES]
    models.add_argument(
        "--models",
        nargs="+",
        choices=family_names,
        default=family_names,
        help="model families to tune",
    )
    tuning.add_argument(
        "--executors",
        type=int,
        default=training.DEFAULT_EXECUTORS,
        help="label in the run keys",
    )
    tuning.add_argument(
        "--one-at-a-time",
        action="store_true",
        help="do not overlap runs, to compare their times",
    )
    tuning.add_argument(
        "--partitions",
        type=int,
        help="tasks per fit (default: by the rows and the cores)",
    )
    output.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    output.add_argument(
        "--show", type=int, default=20, help="rows to print if there is no --output"
    )

    parser = argparse.ArgumentParser(
        prog="offblock", description="Departure-delay data work on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(handler=handler)
        return subparser

    clean = add_command(
        "clean",
        _clean,
        "stage one: clean monthly CSV files or flights.parquet",
        root,
        data,
    )
    clean.add_argument(
        "--years",
        nargs="+",
        type=int,
        default=YEARS,
        help="years of monthly files to expect",
    )
    clean.add_argument(
        "--skip-unreadable",
        action="store_true",
        help="skip files that cannot be opened",
    )
    clean.add_argument(
        "--infer-types",
        action="store_true",
        help="take all monthly files and infer their types",
    )

    prepare = add_command(
        "prepare", _prepare, "stage two: write the sample, train and test sets", root
    )
    prepare.add_argument(
        "--keep-extra", action="store_true", help="pass unknown columns on as features"
    )
    prepare.add_argument(
        "--time-of-day-from",
        choices=preparation.TIME_OF_DAY_SOURCES,
        default="actual",
        help="the departure that gives the time of day; only the scheduled one is known in advance",
    )

    train = add_command(
        "train",
        _train,
        "stage three: tune the models on one sample size",
        root,
        models,
        tuning,
    )
    train.add_argument(
        "--pct", type=int, choices=SAMPLE_PCTS, default=100, help="sample size"
    )
    train.add_argument(
        "--resume", action="store_true", help="skip the runs that have finished"
    )

    add_command(
        "study",
        _study,
        "stage three on all sample sizes, skipping finished runs",
        root,
        models,
        tuning,
    )
    add_command(
        "all",
        _all,
        "all three stages from monthly CSV files, skipping finished ones",
        root,
        data,
        models,
        output,
    )

    rollback = add_command(
        "rollback",
        _roll_back,
        "bring back the models and results that a run's last rerun replaced",
        root,
    )
    rollback.add_argument(
        "--model",
        dest="models",
        nargs=1,
        choices=family_names,
        required=True,
        help="the run's model family",
    )
    rollback.add_argument(
        "--pct",
        type=int,
        choices=SAMPLE_PCTS,
        default=100,
        help="the run's sample size",
    )
    rollback.add_argument(
        "--executors",
        type=int,
        default=training.DEFAULT_EXECUTORS,
        help="the label in the run's key",
    )
    add_command(
        "history",
        _history,
        "every record that was committed to the ledger, the latest first",
        root,
        output,
    )

    run = add_command("run", _run, "run a job or report that `list` names", output)
    run.add_argument("name", choices=discover_jobs(), metavar="NAME")
    run.add_argument("--data", required=True, help="folder with the input")
    run.add_argument(
        "--root",
        help="folder for what a job writes (default: a new one in spark.checkpoint.dir)",
    )
    run.add_argument(
        "--every",
        help="keep a stream running, with a batch at this interval, such as '5 minutes'",
    )
    subparsers.add_parser("list", help="name all jobs and reports")
    return parser
