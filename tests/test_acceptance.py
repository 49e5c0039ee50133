"""Acceptance checks against their SQL statements."""

from __future__ import annotations

import pytest

from regshift.plans import acceptance
from tests.conftest import assert_same

CASES = [
    (acceptance.target_dangling_references, acceptance.TARGET_DANGLING_REFERENCES_SQL, ["table_name", "id", "column_name", "value"]),
    (acceptance.device_rename_preview, acceptance.DEVICE_RENAME_PREVIEW_SQL, ["id", "old_name", "new_name"]),
    (acceptance.expired_allowlist_access, acceptance.EXPIRED_ALLOWLIST_ACCESS_SQL, ["mac", "n_owners", "last_end"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_acceptance_job_matches_sql(spark, request, which, job, sql, columns):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    assert df.count() > 0
    assert_same(df, sql, data_dir, columns)
