"""CLI entry point for corpus jobs: `python -m riskloom.llm <job> <data folder> [options]`."""

from riskloom.cli import main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
