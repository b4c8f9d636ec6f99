"""Every job with reference SQL returns exactly the rows the SQL states,
on the regular tables and on the small copy full of nulls and repeats."""

import os

import pytest

from coachlens import jobs
from coachlens.plans import sql as reference_sql
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, folder, name):
    path = os.path.join(data_root(), folder)
    job = getattr(jobs, name)
    df = job(spark, path)
    con = duck(path)
    expected_cols = [d[0] for d in con.execute(reference_sql.load(name)).description]
    assert df.columns == expected_cols
    got, want = spark_rows(df), duck_rows(con, reference_sql.load(name))
    assert got == want, diff(got, want)
