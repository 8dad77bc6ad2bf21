"""Entry point for corpus jobs: ``python -m shelfwise.llm <job> <data_dir> [options]``."""

from shelfwise.cli import main
from shelfwise.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
