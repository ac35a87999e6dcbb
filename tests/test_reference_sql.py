"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import os

import pytest
from reference import duck, rows_of_spark, rows_of_sql, same_rows

from calorflow.plans import jobs
from calorflow.sql import reference_names, reference_sql


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{scale} tables are not present")
    df = getattr(jobs, name)(spark, folder)
    columns = df.columns
    expected = rows_of_sql(duck(folder), reference_sql(name), columns)
    got = rows_of_spark(df, columns)
    assert len(got) == len(expected)
    mismatch = next((i for i, (g, e) in enumerate(zip(got, expected)) if not same_rows([g], [e])), None)
    assert mismatch is None, (got[mismatch], expected[mismatch])
