"""Registry of CLI commands, discovered from the public functions of the entry point packages."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module


def _discover_entry_points(package: str, first_parameter: str) -> list[Callable]:
    """Recursively find a package's public functions whose first parameter has the given name."""
    return [
        function
        for module in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        )
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and inspect.getfullargspec(function).args[:1] == [first_parameter]
    ]


# These jobs publish in multiple stages, so they take a warehouse and run id instead of one run.
STAGED_JOBS = _discover_entry_points("cartweave.plans", "warehouse")
JOBS = _discover_entry_points("cartweave.plans", "run") + STAGED_JOBS
STREAMS = _discover_entry_points("cartweave.streaming", "warehouse")
QUERIES = _discover_entry_points("cartweave.queries", "spark")
