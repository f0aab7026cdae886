"""Command-line interface: list jobs, run a job or a single stage, and import CSV directories."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from troycast.jobs import all_jobs, writes_output
from troycast.plans.downloads import import_csv_feeds
from troycast.plans.stages import SOURCES, STAGES, StageFailed, run_stage, stages_for
from troycast.session import get_or_create_session
from troycast.sources.downloads import import_download_folder
from troycast.sources.outputs import write_folder
from troycast.sources.tables import read_catalog

log = logging.getLogger(__name__)

_JOB_OPTIONS = ("source", "force", "models_dir", "bins", "exact")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("troycast").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except StageFailed as exc:
        log.error("%s", exc)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30} {job.__doc__.splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = all_jobs()[arguments.job]
    options = {
        name: value for name in _JOB_OPTIONS if (value := getattr(arguments, name))
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{arguments.job} does not take {', '.join(sorted(unsupported))}"
        )
    spark = get_or_create_session(arguments.master)
    if writes_output(job):
        job(spark, arguments.input, arguments.output, **options).show(truncate=False)
    elif arguments.output:
        write_folder(job(spark, arguments.input), f"{arguments.output}/{arguments.job}")
    else:
        job(spark, arguments.input).show(truncate=False)


def _run_stage(arguments: argparse.Namespace) -> None:
    (stage,) = (
        stage for stage in stages_for(arguments.source) if stage.name == arguments.stage
    )
    spark = get_or_create_session(arguments.master)
    run_stage(spark, stage, arguments.input, arguments.output, arguments.source)


def _import_feeds(arguments: argparse.Namespace) -> None:
    spark = get_or_create_session(arguments.master)
    catalog = read_catalog(spark, arguments.output)
    import_csv_feeds(spark, arguments.input, catalog, arguments.output)


def _import_downloads(arguments: argparse.Namespace) -> None:
    spark = get_or_create_session(arguments.master)
    import_download_folder(spark, arguments.input, arguments.output, arguments.table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="troycast", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser("run", help="run a job")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--input", required=True, help="folder of input tables")
    run.add_argument("--output", help="folder for the job's outputs")
    run.add_argument("--source", choices=SOURCES, help="what the stages start from")
    run.add_argument(
        "--force", action="store_true", help="redo stages that are up to date"
    )
    run.add_argument(
        "--models-dir", help="folder of saved models to use instead of the default"
    )
    run.add_argument(
        "--bins", type=int, help="how many quantile bins trees give each predictor"
    )
    run.add_argument(
        "--exact", action="store_true", help="let trees try every threshold"
    )
    run.set_defaults(command=_run_job)

    stage = commands.add_parser("stage", help="run one stage of run_all_stages")
    stage.add_argument("stage", choices=[stage.name for stage in STAGES])
    stage.add_argument("--input", required=True, help="folder of input tables")
    stage.add_argument("--output", required=True, help="folder that the stages share")
    stage.add_argument(
        "--source", choices=SOURCES, default="feeds", help="what they start from"
    )
    stage.set_defaults(command=_run_stage)

    downloads = commands.add_parser(
        "import", help="add a folder of CSV files to an input table"
    )
    downloads.add_argument("table", choices=["quote_files", "indicator_files"])
    downloads.add_argument("--input", required=True, help="folder of CSV files")
    downloads.add_argument("--output", required=True, help="folder of input tables")
    downloads.set_defaults(command=_import_downloads)

    feeds = commands.add_parser(
        "import-feeds", help="turn CSV histories into the two raw feeds"
    )
    feeds.add_argument(
        "--input", required=True, help="folder with quotes/ and indicators/"
    )
    feeds.add_argument(
        "--output", required=True, help="folder of input tables, with the catalog"
    )
    feeds.set_defaults(command=_import_feeds)
    return parser
