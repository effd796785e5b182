"""Discover the built-in queries in ``framelake.plans`` and parametrize tests over them."""

import importlib
import inspect
import pkgutil
from itertools import product
from typing import NamedTuple

import pytest
from pyspark.sql import Row

from framelake import plans


def _discover_queries():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes_dataset = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if takes_dataset and not name.startswith("_"):
                yield name, function, getattr(module, f"{name.upper()}_SQL", None)


QUERIES = {name: function for name, function, _ in _discover_queries()}
SQL_STATEMENTS = {name: sql for name, _, sql in _discover_queries() if sql}


def parametrize_queries(*names, datasets=("data_dir", "awkward_dir")):
    """Parametrize a test by query and dataset for the ``answer`` and ``folder`` fixtures."""
    return pytest.mark.parametrize(("name", "dataset"), list(product(names, datasets)))


class QueryResult(NamedTuple):
    """A query's collected result."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]

    @property
    def columns(self):
        return [name for name, _ in self.dtypes]

    def collect(self):
        return self.rows
