"""CLI entry point for the corpus jobs: ``python -m keepline.llm <job> --input FOLDER --output FOLDER``."""

import sys

from keepline.catalog import discover_jobs
from keepline.cli import main
from keepline.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs), as_parquet=True))
