"""Run one job from the command line and save its result as Parquet.

    spark-submit --py-files linkrank.zip --conf spark.checkpoint.dir=hdfs:///shared/work \\
        linkrank/__main__.py pagerank hdfs:///data/wiki hdfs:///out/ranks --iterations 10

or ``python -m linkrank ...`` with a local Spark. ``JOB`` is any job function
of ``linkrank.plans`` or ``linkrank.streaming.jobs`` that takes
``(spark, folder)``; the options are parameters of the jobs, and one that the
chosen job does not have is an error.
"""

from __future__ import annotations

import argparse
import inspect

from linkrank.plans import dump_jobs, graph_jobs, index_jobs, rank_jobs, search_jobs, service_jobs, table_jobs
from linkrank.session import build_session
from linkrank.streaming import jobs as stream_jobs

MODULES = [dump_jobs, graph_jobs, index_jobs, rank_jobs, search_jobs, service_jobs, table_jobs, stream_jobs]


#: Job parameters that name folders: where to write files, and which files, tables or saved state to use.
FOLDERS = ("out_dir", "text_dir", "table_dir", "tables_dir", "index_dir", "rank_dir", "state_dir")


def jobs() -> dict:
    """Job name -> function, for every public job defined in the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="linkrank", description="Run one linkrank job and save its result.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("out", help="folder to write the result to, as Parquet (replaced)")
    parser.add_argument("--iterations", type=int)
    parser.add_argument("--word")
    parser.add_argument("--start")
    parser.add_argument("--k", type=int)
    parser.add_argument("--block-size", type=int)
    for name in FOLDERS:
        parser.add_argument("--" + name.replace("_", "-"))
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    options = {name: getattr(args, name) for name in ("iterations", "word", "start", "k", "block_size", *FOLDERS) if getattr(args, name) is not None}
    if unknown := options.keys() - accepted.keys():
        parser.error(f"{args.job} has no parameter {', '.join(sorted(unknown))}")
    spark = build_session(f"linkrank-{args.job}", args.master)
    fn(spark, args.folder, **options).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
