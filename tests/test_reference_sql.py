"""Every job with a reference SQL statement returns the same rows as DuckDB running that statement."""

from __future__ import annotations

import pytest

from orchard.plans import reference_sql, shop
from tests.conftest import data_dir, duckdb_rows, normalized_rows

NAMES = sorted(reference_sql.REFERENCE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    df = getattr(shop, name)(spark, base)
    cols, expected = duckdb_rows(base, reference_sql.REFERENCE_SQL[name])
    assert df.columns == cols
    got = normalized_rows(df.collect())
    want = normalized_rows(expected)
    assert len(got) == len(want)
    diff = [r for r in got if r not in set(want)][:5]
    assert got == want, f"first differing rows: {diff}"
