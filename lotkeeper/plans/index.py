"""Discover the predefined queries by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from lotkeeper import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function in this package that takes ``(spark, folder)``, by name."""
    modules = [
        import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if not name.startswith("_") and _is_query(function, module.__name__)
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(
        import_module(query.__module__), f"{query.__name__.upper()}_SQL", None
    )


def parse_parameters(query: Query, raw_args: Iterable[str]) -> dict[str, object]:
    """Parse a query's extra arguments from strings like ``product_id=7`` or ``as_of=2024-12-01``."""
    params = dict(list(inspect.signature(query).parameters.items())[2:])
    kwargs = {}
    for name, _, raw_value in (arg.partition("=") for arg in raw_args):
        if name not in params:
            raise ValueError(
                f"{query.__name__} takes {', '.join(params) or 'no parameters'}"
            )
        param_type = (get_args(params[name].annotation) or [params[name].annotation])[0]
        parse = getattr(param_type, "fromisoformat", param_type)
        is_list = get_origin(params[name].annotation) is Sequence
        kwargs[name] = (
            list(map(parse, raw_value.split(","))) if is_list else parse(raw_value)
        )
    return kwargs


def _is_query(function: object, module_name: str) -> bool:
    if not inspect.isfunction(function) or function.__module__ != module_name:
        return False
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "folder"]
    return has_query_params and signature.return_annotation is DataFrame
