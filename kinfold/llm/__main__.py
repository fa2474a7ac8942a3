"""Run a corpus report from the command line: ``python -m kinfold.llm --help``."""

from kinfold.catalog import discover_jobs
from kinfold.cli import main
from kinfold.llm import queries

if __name__ == "__main__":
    main(discover_jobs(queries))
