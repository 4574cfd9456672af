"""CLI entry point for corpus jobs: ``python -m almoner.llm JOB --input IN --output OUT``."""

from almoner.cli import discover_jobs, main
from almoner.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
