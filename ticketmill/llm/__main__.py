"""CLI entry point for the corpus jobs: `python -m ticketmill.llm JOB --data-dir FOLDER`."""

import sys

from ticketmill.cli import main
from ticketmill.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
