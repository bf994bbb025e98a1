"""Command-line interface for corpus jobs: ``python -m blotter.llm <job> <data_dir> [options]``."""

import sys

from blotter.cli import main

if __name__ == "__main__":
    sys.exit(main(modules=["blotter.llm.jobs"]))
