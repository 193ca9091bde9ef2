"""CLI entry point: ``python -m tillhouse.llm JOB DATA_DIR``."""

import sys

from tillhouse.cli import main
from tillhouse.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(
        main(
            jobs=JOBS, description="Prepare a text corpus for language-model training."
        )
    )
