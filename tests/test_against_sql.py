"""Each job whose result has a SQL statement in ``epiframe/plans/sql`` gives
the same rows as that statement run by DuckDB over the same tables."""

from __future__ import annotations

import pytest
from compare import assert_same

from epiframe.plans import panel_jobs, reference_sql, reference_sql_names, report_jobs

JOB_MODULES = (panel_jobs, report_jobs)

# A regular scale and the small copy of the tables with nulls, repeated rows and repeated keys.
SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_sql(spark, data_root, name, scale):
    tables = str(data_root / scale)
    job = next(getattr(m, name) for m in JOB_MODULES if hasattr(m, name))
    assert_same(job(spark, tables), reference_sql(name), tables)
