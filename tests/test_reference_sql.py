"""Each job with a DuckDB statement returns the same rows as it, on the
small tables and on the copy with nulls, repeats and repeated keys."""

import os

import pytest

from sluice.catalog import JOBS
from sluice.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows

NAMES = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(JOBS[name](spark, data_dir), reference_sql(name), data_dir)
