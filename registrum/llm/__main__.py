"""Command-line interface: ``python -m registrum.llm JOB DATA``."""

import argparse

from registrum.catalog import get_module_jobs
from registrum.cli import run_command
from registrum.llm import jobs

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        "registrum.llm", description="Jobs on a training corpus."
    )
    run_command(parser, get_module_jobs(jobs), arguments=None)
