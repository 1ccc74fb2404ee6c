"""Run a corpus job: ``python -m tallyfold.llm <job> DATA_DIR [options]``."""

from tallyfold.catalogue import get_module_jobs
from tallyfold.cli import main
from tallyfold.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
