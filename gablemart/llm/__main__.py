"""Run a corpus job from the command line: ``python -m gablemart.llm --help``."""

import sys

from gablemart.catalog import discover_jobs
from gablemart.cli import main
from gablemart.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
