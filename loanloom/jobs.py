"""Job discovery for the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanloom import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_jobs() -> dict[str, Job]:
    """Map names to functions that require only `spark` and `data_dir` and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            jobs.update({name: func for name, func in functions if _is_job(func)})
    return dict(sorted(jobs.items()))
