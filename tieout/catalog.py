"""Job discovery, for looking up and running jobs by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tieout import analytics, jobs, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose required parameters are exactly ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for package in (jobs, analytics, streaming):
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
