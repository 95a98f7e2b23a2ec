"""Every job that has a reference SQL statement returns exactly what the SQL returns.

Run on the odd tables (nulls, repeats, repeated keys) and on the smallest
regular size.
"""

from __future__ import annotations

import pytest

from hackline.plans import jobs, streams
from hackline.reference_sql import REFERENCE_SQL
from tests.conftest import duck
from tests.helpers import bag


def job(name):
    for module in (jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("root_fixture", ["odd_root", "small_root"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_equals_reference_sql(spark, request, root_fixture, name):
    root = request.getfixturevalue(root_fixture)
    got = job(name)(spark, root)
    want = duck(root).execute(REFERENCE_SQL[name])
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in want.description]
    assert bag(got.collect()) == bag(want.fetchall())
