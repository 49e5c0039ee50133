"""Target-snapshot jobs against their SQL statements."""

from __future__ import annotations

import pytest

from regshift.plans import target
from tests.conftest import assert_same

U = ["id", "rut", "idtipousuario", "idestadousuario", "fechainicio", "fechatermino"]
M = ["id", "tipointerfaz", "mac", "iddispositivo"]
CASES = [
    (target.duplicate_user_groups, target.DUPLICATE_USER_GROUPS_SQL, ["rut", "idtipousuario", "n"]),
    (target.drop_earliest_duplicates, target.DROP_EARLIEST_DUPLICATES_SQL, U),
    (target.purge_placeholder_users, target.PURGE_PLACEHOLDER_USERS_SQL, U),
    (target.user_cleanup, target.USER_CLEANUP_SQL,
     ["id", "fechainicio", "fechatermino", "rut", "idtipousuario", "idestadousuario", "reason"]),
    (target.user_survivorship, target.USER_SURVIVORSHIP_SQL, U),
    (target.expired_users, target.EXPIRED_USERS_SQL, U),
    (target.entity_totals, target.ENTITY_TOTALS_SQL, ["entity", "n"]),
    (target.users_by_role, target.USERS_BY_ROLE_SQL, ["idtipousuario", "n"]),
    (target.devices_by_role, target.DEVICES_BY_ROLE_SQL, ["idtipousuario", "n"]),
    (target.macs_by_interface, target.MACS_BY_INTERFACE_SQL, ["tipointerfaz", "n"]),
    (target.devices_per_user, target.DEVICES_PER_USER_SQL, ["idusuario", "cantidad"]),
    (target.exception_counts, target.EXCEPTION_COUNTS_SQL, ["expired", "over_limit"]),
    (target.users_over_device_limit, target.USERS_OVER_DEVICE_LIMIT_SQL, U + ["cantidad"]),
    (target.migration_statistics_report, target.MIGRATION_STATISTICS_REPORT_SQL, ["section", "label", "n"]),
    (target.prune_unlisted_macs, target.PRUNE_UNLISTED_MACS_SQL, M),
    (target.conflicting_devices, target.CONFLICTING_DEVICES_SQL, ["iddispositivo", "n"]),
    (target.delete_conflicting_devices, target.DELETE_CONFLICTING_DEVICES_SQL, ["id", "idequipo", "idusuario"]),
    (target.conflict_report, target.CONFLICT_REPORT_SQL,
     ["iddispositivo", "idusuario", "rut", "fechainicio", "fechatermino", "mac"]),
    (target.reconcile_and_clean_target, target.RECONCILE_AND_CLEAN_TARGET_SQL, M),
    (target.serial_by_mac, target.SERIAL_BY_MAC_SQL, ["mac", "serial"]),
    (target.devices_without_macs, target.DEVICES_WITHOUT_MACS_SQL, ["idequipo", "n_links"]),
    (target.prune_unreferenced, target.PRUNE_UNREFERENCED_SQL, U),
    (target.rename_devices, target.RENAME_DEVICES_SQL, ["iddispositivo", "new_name"]),
    (target.delimited_report_sink, target.DELIMITED_REPORT_SINK_SQL, ["value"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_target_job_matches_sql(spark, request, which, job, sql, columns):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir, columns)
