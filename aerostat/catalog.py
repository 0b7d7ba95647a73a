"""Every analysis by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerostat.plans import aircraft, airports, carriers, effects, forecast, models, network, quality, routes
from aerostat.plans import rotations, samples, sequences, similarity, time_slots, weather

_MODULES = [time_slots, airports, carriers, aircraft, routes, quality, sequences, rotations, samples,
            network, weather, effects, similarity, forecast, models]


def analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public analysis functions of ``(spark, folder)``, keyed by name."""
    import inspect

    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))
