"""Named jobs of the warehouse: each takes a session and a folder of raw tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import analytics, customers, estimates, exports, loads, profiling, quality, star
from strata.streaming import jobs as streams

_MODULES = (star, quality, profiling, analytics, customers, exports, estimates, streams)
_EXTRA = {"load_silver_tables": loads.load_silver_tables, "publish_gold_star": loads.publish_gold_star}


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking (spark, folder of raw tables), by name."""
    found = dict(_EXTRA)
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "source_dir") and code.co_argcount == 2:
                found[name] = fn
    return found
