"""The command line: list the jobs, run one, land the tables of a spec, or compact tables."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from tributary import jobs
from tributary.jobs.connections.ingest import ingest_spec
from tributary.session import build_session, scratch
from tributary.sinks.table import Warehouse


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs under :mod:`tributary.jobs` and return them keyed by name."""
    jobs_by_name = {}
    for module in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        jobs_by_name.update(
            inspect.getmembers(importlib.import_module(module.name), is_job)
        )
    return jobs_by_name


def is_job(member: object) -> bool:
    """Return whether ``member`` is a job.

    A job is a public function whose required positional parameters are exactly
    ``(spark, data_dir)`` and whose return annotation is ``DataFrame``.
    """
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    positional = [
        p for p in signature.parameters.values() if p.kind == p.POSITIONAL_OR_KEYWORD
    ]
    required = [p.name for p in positional if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = find_jobs()
    parser = _build_parser(jobs_by_name)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs_by_name.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "compact":
        Warehouse(build_session(), args.target).compact()
        return

    if args.command == "ingest":
        spec = json.loads(args.spec.read_text())
        job = ingest_spec
        settings = {"spec": spec, "publish_in": args.publish_in}
    else:
        job, settings = jobs_by_name[args.job], {}
    if args.target:
        if "target" not in inspect.signature(job).parameters:
            parser.error(
                f"{job.__name__} stores no tables; use --output to keep its result"
            )
        settings["target"] = args.target
    if "root" in inspect.signature(job).parameters:
        if not args.root:
            parser.error(f"{job.__name__} writes files; name their folder with --root")
        settings["root"] = args.root

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tributary").setLevel(logging.INFO)
    run_job(job, args.data, args.output, **settings)


def run_job(
    job: Callable[..., DataFrame], data_dir: str, output: str | None, **settings: object
) -> None:
    """Run a job, write its result to ``output`` or show it, then release intermediate results."""
    with scratch():
        result_df = job(build_session(), data_dir, **settings)
        if output:
            result_df.write.parquet(output)
        else:
            result_df.show()


def _build_parser(jobs_by_name: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tributary", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=sorted(jobs_by_name), metavar="job")
    run_parser.add_argument("--root", help="the folder for a job that writes files")
    compact_parser = subparsers.add_parser(
        "compact", help="fold the patches of stored tables in"
    )
    compact_parser.add_argument(
        "--target", required=True, help="the folder of the stored tables"
    )
    ingest_parser = subparsers.add_parser("ingest", help="land the tables of a spec")
    ingest_parser.add_argument("spec", type=Path, help="a JSON file")
    ingest_parser.add_argument(
        "--publish-in",
        nargs=2,
        default=(),
        metavar=("CATALOG", "SCHEMA"),
        help="where to publish the tables that name no catalog and schema",
    )
    for subparser in (run_parser, ingest_parser):
        subparser.add_argument(
            "--data", required=True, help="the folder of the landing zone"
        )
        subparser.add_argument(
            "--target",
            required=subparser is ingest_parser,
            help="the folder for stored tables",
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
    return parser
