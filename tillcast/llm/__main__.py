"""CLI entry point for the corpus jobs: ``python -m tillcast.llm JOB DATA_DIR [options]``."""

from tillcast.cli import main
from tillcast.llm.jobs import JOBS

main(jobs=JOBS)
