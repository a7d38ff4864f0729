"""Run a job with ``python -m forgepulse`` or ``spark-submit``."""

from forgepulse.cli import main

if __name__ == "__main__":
    main()
