"""The corpus jobs as commands: ``python -m forgepulse.llm JOB DATA_DIR [options]``."""

from forgepulse.cli import main
from forgepulse.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
