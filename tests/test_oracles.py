"""Every query with SQL stating its result must match DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import shelfrank.plans as plans_pkg
from shelfrank.plans import enrich, evaluation, features, inputs, ranking, reports, splits
from shelfrank.streaming import rollups as streaming
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows

SQL_DIR = Path(plans_pkg.__file__).parent / "sql"
MODULES = [enrich, evaluation, features, inputs, ranking, reports, splits, streaming]


def _jobs():
    jobs = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        for mod in MODULES:
            fn = getattr(mod, path.stem, None)
            if callable(fn) and fn.__module__ == mod.__name__:
                jobs[path.stem] = fn
                break
    return jobs


JOBS = _jobs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    df = JOBS[name](spark, root)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    duck_cols, duck_rows = duckdb_rows(root, sql)
    assert_same_rows(df.columns, df.collect(), duck_cols, duck_rows, f"{name}@{scale}")
