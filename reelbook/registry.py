"""Job discovery. Jobs are the public functions of every ``reelbook.<subject>.jobs`` module."""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each takes a session and data directory and returns a DataFrame."""
    folders = resources.files("reelbook").iterdir()
    jobs = {}
    for subject in sorted(
        folder.name for folder in folders if (folder / "jobs.py").is_file()
    ):
        module = importlib.import_module(f"reelbook.{subject}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs
