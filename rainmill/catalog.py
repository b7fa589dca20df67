"""Every job by name, for the command line and for users who pick jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rainmill import streaming
from rainmill.plans import (
    audit, control, fleet, ingest, locations, moisture, readings, recovery, registry, replay, usage,
)

_MODULES = (control, replay, usage, ingest, audit, fleet, registry, readings, moisture, locations,
            recovery, streaming)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public job functions whose first two parameters are (spark, base_dir)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        names = getattr(module, "__all__", None) or dir(module)
        for name in names:
            fn = getattr(module, name)
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            home = fn.__module__
            if params[:2] == ["spark", "base_dir"] and home.startswith("rainmill.") \
                    and not home.endswith("._common"):
                found.setdefault(name, fn)
    return dict(sorted(found.items()))


def describe(name: str) -> str:
    doc = inspect.getdoc(jobs()[name]) or ""
    return doc.splitlines()[0] if doc else ""
