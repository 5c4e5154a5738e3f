"""Run a single corpus job: ``python -m tributary.llm dedupe_lines --data /data/corpus``."""

import argparse
import inspect
from collections.abc import Sequence

from tributary.cli import is_job, run_job
from tributary.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = dict(inspect.getmembers(jobs, is_job))
    parser = argparse.ArgumentParser(prog="tributary.llm", description=jobs.__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument(
        "--root", help="a new folder for the files of a job that writes some"
    )
    parser.add_argument(
        "--output", help="a new folder for the result, instead of showing it"
    )
    args = parser.parse_args(argv)
    job = jobs_by_name[args.job]
    if ("root" in inspect.signature(job).parameters) != bool(args.root):
        parser.error("--root goes with the jobs that write files, and only with those")
    run_job(job, args.data, args.output, **({"root": args.root} if args.root else {}))


if __name__ == "__main__":
    main()
