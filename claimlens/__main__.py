"""Command line: run one job over a folder of landing tables.

    python -m claimlens <job> <folder> [--claim-ids ID,ID] [--store PATH] [--unit day] [--out PATH] [--show N]

``job`` is any function name of :mod:`claimlens.jobs` (for example
``kpi_summary_dashboard`` or ``claims_full_run``). With ``--out`` the result
is written as headered CSV to PATH, replacing earlier output; jobs that publish
several datasets write them there instead. Otherwise the first rows are shown.
Jobs that keep tables up to date hold them in ``--store``: a further call with the
same folder replaces, replays or resumes what is there.
Under ``spark-submit`` the job runs on the master that was submitted to.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from claimlens import jobs
from claimlens.session import configure
from claimlens.sources.sinks import write_csv


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
                  and n not in ("pipeline", "raw_tables", "review_claim_ids"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="claimlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the landing tables")
    parser.add_argument("--out", help="write the result as CSV here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--claim-ids", type=lambda x: x.split(","), help="claims to trace, for jobs that trace claims")
    parser.add_argument("--store", help="folder that holds the tables of upkeep jobs between calls")
    parser.add_argument("--unit", choices=("day", "month", "quarter"), help="landing time that upkeep jobs apply at once")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    known = inspect.signature(job).parameters
    given = {name: value for name in ("claim_ids", "store", "unit", "out") if (value := getattr(args, name)) is not None}
    if unknown := [name for name in given if name not in known and name != "out"]:
        parser.error(f"{args.job} takes no --{unknown[0].replace('_', '-')}")
    chosen = {name: value for name, value in given.items() if name in known}
    spark = configure(SparkSession.builder.appName("claimlens").getOrCreate())
    result = job(spark, args.folder, **chosen)
    if args.out and "out" not in known:
        write_csv(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
