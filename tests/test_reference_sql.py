"""Every query with a DuckDB statement returns the same rows as that statement, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from stockroom.plans import queries as Q
from stockroom.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    sf_dir = os.path.join(data_root, folder)
    assert_same(getattr(Q, name)(spark, sf_dir), duck(sf_dir), REFERENCE_SQL[name])
