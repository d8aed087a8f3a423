"""Run a corpus job: ``python -m fenscope.llm JOB DATA``."""

from fenscope import cli
from fenscope.llm import queries

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(queries))
