"""Run a corpus job from the command line: ``python -m shelfrank.llm JOB --data FOLDER``."""

from shelfrank.cli import main
from shelfrank.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
