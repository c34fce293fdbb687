"""Run a job: ``python -m rollbook JOB DATA_DIR [options]``, or pass this file to ``spark-submit``."""

from rollbook.cli import main

if __name__ == "__main__":
    main()
