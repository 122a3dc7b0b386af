"""Look up predefined queries by name and parse their parameters."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelmart.operators.reports import BadRequest
from channelmart.queries import (
    activity,
    daily,
    estimates,
    fetches,
    images,
    lake,
    marts,
    networks,
    prices,
    quality,
    reports,
    streams,
    text,
    vision,
)
from channelmart.queries.snapshot import Source

Query = Callable[[SparkSession, Source], DataFrame]

_WAREHOUSE_MODULES = (daily, lake, images, marts, quality, reports, streams)
_ANALYSIS_MODULES = (activity, fetches, prices, text, networks, estimates, vision)


def all_queries() -> dict[str, Query]:
    """Map names to the public query functions that take a ``source`` and return a DataFrame."""
    return {
        name: function
        for module in _WAREHOUSE_MODULES + _ANALYSIS_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] == "DataFrame"
        and "source" in function.__annotations__
        and not name.startswith("_")
    }


def parse_parameters(query: Query, settings: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into query parameters, casting each to the type of its default.

    Lists are comma-separated, timestamps are ISO-8601, and functions use ``module:function``.
    """
    _, _, *query_params = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in query_params}
    parsed = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise BadRequest(
                f"{query.__name__} takes {', '.join(defaults) or 'no parameters'}"
            )
        try:
            parsed[name] = _parse_value(raw_value, like=defaults[name])
        except ValueError as error:
            raise BadRequest(f"{name}: {error}") from error
    return parsed


def _parse_value(raw_value: str, like: object) -> object:
    match like:
        case None:
            return pkgutil.resolve_name(raw_value)
        case date():
            return type(like).fromisoformat(raw_value)
        case tuple():
            return tuple(raw_value.split(","))
    return type(like)(raw_value)
