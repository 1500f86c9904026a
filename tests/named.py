"""Named queries, and the reference SQL for those with exact results."""

import importlib
import importlib.util

from gantryflow.plans.catalog import named_queries

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    """Return the query's SQL constant from its sibling ``*_sql`` module, or None if missing."""
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)
