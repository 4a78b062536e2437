"""Run a corpus job: ``python -m tieout.llm NAME --data FOLDER --output FOLDER``."""

from tieout.llm.cli import run_command
from tieout.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(run_command({job.__name__: job for job in JOBS}))
