"""Report discovery. A report is a public function that requires only ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tillscope.plans import inputs

REPORT_PACKAGES = (
    "drilldowns",
    "incremental",
    "ingest",
    "jobs",
    "models",
    "plans",
    "quality",
    "streaming",
)

Report = Callable[..., DataFrame]


def _is_report(function: Report) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_input_loader = function.__module__ == inputs.__name__
    return (
        required == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
        and not is_input_loader
    )


@cache
def reports() -> dict[str, Report]:
    """Return all reports keyed by name, in module order."""
    registry = {}
    for package in (
        importlib.import_module(f"tillscope.{name}") for name in REPORT_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                is_defined_in_module = (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                )
                if (
                    is_defined_in_module
                    and not name.startswith("_")
                    and _is_report(function)
                ):
                    registry[name] = function
    return registry
