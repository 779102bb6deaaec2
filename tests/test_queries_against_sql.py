"""Check that every query with a reference SQL definition returns the same results as that SQL."""

import importlib
import pkgutil

import pytest

import starwake.queries
from tests.support import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        starwake.queries.__path__, "starwake.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, sql in vars(module).items():
            query = getattr(module, name.removesuffix("_SQL").lower(), None)
            if name.endswith("_SQL") and callable(query):
                yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(_discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), tables, sql)
