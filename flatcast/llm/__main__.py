"""Command-line entry point for the corpus jobs: ``python -m flatcast.llm``."""

from flatcast.cli import build_parser, main
from flatcast.llm.jobs import JOBS

if __name__ == "__main__":
    main(
        parser=build_parser(
            "flatcast.llm", "Prepare training data for language models on Spark.", JOBS
        )
    )
