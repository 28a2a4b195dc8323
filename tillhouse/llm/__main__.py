"""Run a corpus job on a data directory and write its result: ``python -m tillhouse.llm JOB FOLDER OUTPUT``."""

import argparse
from collections.abc import Sequence

from tillhouse.llm import jobs
from tillhouse.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.main_texts,
        jobs.url_verdicts,
        jobs.quality_rules,
        jobs.simhash_groups,
        jobs.benchmark_leaks,
        jobs.surrogate_texts,
        jobs.source_mix,
        jobs.balanced_shards,
        jobs.formatted_chats,
        jobs.token_files,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "output",
        help="new folder for the result, as Parquet; token files go to OUTPUT-tokens",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    args = parser.parse_args(argv)
    options = (
        {"location": f"{args.output.rstrip('/')}-tokens"}
        if JOBS[args.job] is jobs.token_files
        else {}
    )
    JOBS[args.job](build_session(args.master), args.data_dir, **options).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
