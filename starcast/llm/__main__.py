"""Run a corpus job from the command line: ``python -m starcast.llm JOB FOLDER``."""

from starcast.__main__ import main
from starcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
