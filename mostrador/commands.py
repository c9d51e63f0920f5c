"""Discovery of runnable queries and jobs by signature, so there is no registry to maintain."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from mostrador import jobs, models, plans, streaming


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Map names to the public functions that take a session and an input or output directory and return a DataFrame."""
    commands = {}
    for package in (jobs, plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and _is_command(function)
                ):
                    commands[name] = function
    return dict(sorted(commands.items()))


def _is_command(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_spark_and_dir = list(signature.parameters)[:2] in (
        ["spark", "data_dir"],
        ["spark", "output_dir"],
    )
    return takes_spark_and_dir and signature.return_annotation == "DataFrame"
