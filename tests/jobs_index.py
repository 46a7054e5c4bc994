"""Find a job function of the library by query name."""

from __future__ import annotations

import importlib
import pkgutil

import people_profiler.jobs as jobs


def all_jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(jobs.__path__):
        mod = importlib.import_module(f"people_profiler.jobs.{info.name}")
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                found.setdefault(name, fn)
    return found
