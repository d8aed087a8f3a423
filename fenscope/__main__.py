"""Run a job from the command line: ``python -m fenscope JOB DATA_DIR [options]``."""

from fenscope.cli import main

if __name__ == "__main__":
    main()
