"""Every query that SQL can state is compared with its DuckDB statement."""

import pytest

import compare
from cadence.oracles import load_all
from cadence.plans import jobs

ORACLES = load_all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql(spark, scale, name):
    root = compare.data_root(scale)
    con = compare.duck(root)
    df = getattr(jobs, name)(spark, root)
    assert df.columns == compare.duck_columns(con, ORACLES[name])
    got, want = compare.spark_rows(df), compare.duck_rows(con, ORACLES[name])
    assert got == want, compare.diff(got, want)
