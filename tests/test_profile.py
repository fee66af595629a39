"""The fused profile report agrees with the single-purpose profile jobs."""

import math
import os

import pytest

from contrail.plans import cleaned
from tests.conftest import data_root


def _expected(spark, tables):
    out = {}
    for r in cleaned.null_counts_per_column(spark, tables).collect():
        out[(r.column_name, "n_null")] = r.n_null
    for r in cleaned.constant_column_check(spark, tables).collect():
        out[(r.column_name, "n_distinct")] = r.n_distinct
    for r in cleaned.describe_numeric_columns(spark, tables).collect():
        for m in ("n", "mean", "stddev", "min", "max"):
            out[(r.column_name, m)] = r[m]
    for r in cleaned.arrival_delay_correlations(spark, tables).collect():
        out[(r.column_name, "corr_arrdelay")] = r.corr
    for r in cleaned.stage_row_counts(spark, tables).collect():
        out[("*", "rows_" + r.stage)] = r.n_rows
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_profile_report_matches_parts(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    got = {(r.column_name, r.metric): r.value for r in cleaned.flight_profile_report(spark, tables).collect()}
    expected = _expected(spark, tables)
    assert set(got) == set(expected)
    for key, value in expected.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-9), key
