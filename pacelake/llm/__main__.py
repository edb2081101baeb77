"""Run a corpus job from the command line, e.g. `python -m pacelake.llm near_duplicates /data/corpus /data/groups`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pacelake.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from `queries` and write its full result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {name: job for name, job in functions if job.__module__ == queries.__name__}
    parser = argparse.ArgumentParser(
        prog="python -m pacelake.llm", description="Prepare a text corpus with Spark."
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName("pacelake").getOrCreate()
    jobs[options.job](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
