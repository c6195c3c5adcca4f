"""Run one job from the command line.

    python -m piste <job> <folder> [--out PATH] [--stream-dir PATH] [--show N] [--master URL]

``job`` is a function name in ``piste.runs`` (``python -m piste --list``
prints them); ``folder`` holds the raw tables. The result is written as
Parquet to ``--out`` when given, else its first rows are printed. A stream run
with ``--stream-dir`` keeps its output and checkpoint there; run it again with the
same folder to go on with the files that have arrived since.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from piste import runs
from piste.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__ and not name.startswith("_") and name != "run_folder"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m piste", description="Run one rental job on a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--table-dir")
    parser.add_argument("--stream-dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(job_names())}")
    folders = {"spark.piste.output.dir": args.table_dir, "spark.piste.stream.dir": args.stream_dir}
    spark = build_session(args.master, conf={name: folder for name, folder in folders.items() if folder})
    result = getattr(runs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
