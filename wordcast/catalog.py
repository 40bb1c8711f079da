"""Every job by name, for the command line."""

from __future__ import annotations

from wordcast.plans import (adaptation, approx, audit, build, changes, completions, corrections, evaluation, incremental,
                            interpolation, intervals, kneser_ney, loading, pruning, serving, smoothing, steps, typing, versions)
from wordcast.streaming import lines as stream_lines
from wordcast.streaming import requests as stream_requests

_MODULES = (build, steps, serving, evaluation, audit, approx, incremental, interpolation, loading,
            smoothing, typing, changes, corrections, versions, kneser_ney, intervals, pruning,
            completions, adaptation, stream_lines, stream_requests)


def jobs() -> dict:
    """Public job functions of the form ``job(spark, tables_dir, ...)``."""
    found = {}
    for module in _MODULES:
        for name in getattr(module, "__dict__", {}):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and _runnable(fn)):
                found[name] = fn
    return found


def _runnable(fn) -> bool:
    """Takes (spark, tables_dir) and gives every other parameter a default."""
    import inspect
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "tables_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))
