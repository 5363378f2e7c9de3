"""Job discovery and parsing of job settings from strings."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame

from usagelake import plans, streaming
from usagelake.functions.dates import today

Job = Callable[..., DataFrame]

_TIME_UNITS = {"m": "minutes", "h": "hours", "d": "days"}
_BOOLEAN_VALUES = {"true": True, "false": False}


def discover_jobs() -> dict[str, Job]:
    """Find public functions in ``plans`` and ``streaming`` whose first parameters are ``spark`` and ``data_dir``."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_default_settings(job: Job) -> dict[str, Any]:
    """Return the job parameters that can be set from strings, mapped to their defaults."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if value not in (None, inspect.Parameter.empty)
    }


def parse_settings(job: Job, raw_settings: Mapping[str, str]) -> dict[str, Any]:
    """Parse string settings into job arguments, converting each to the type of its default."""
    defaults, settings = get_default_settings(job), {}
    for name, raw_value in raw_settings.items():
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has {', '.join(defaults) or 'none'}"
            )
        try:
            settings[name] = _parse_value(defaults[name], raw_value)
        except (ValueError, LookupError):
            raise ValueError(
                f"cannot read {raw_value!r} as a value of {name}"
            ) from None
    return settings


def _parse_value(default: Any, raw_value: str) -> Any:
    match default:
        case tuple():
            return tuple(
                _parse_value(default[0], item) for item in raw_value.split(",") if item
            )
        case bool():
            return _BOOLEAN_VALUES[raw_value.lower()]
        case date():
            return today() if raw_value == "today" else date.fromisoformat(raw_value)
        case timedelta():
            return timedelta(**{_TIME_UNITS[raw_value[-1]]: int(raw_value[:-1])})
        case _:
            return type(default)(raw_value)
