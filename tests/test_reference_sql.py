"""Every table and dump report against its reference SQL, on the small and the
odd tables (nulls, repeated rows and repeated keys)."""

import pytest

from podium.plans import answer_reports, answer_reports_sql, community, community_sql, dump_reports, dump_sql
from tests.conftest import data_dir
from tests.helpers import assert_matches_sql, duck

import os


def _cases():
    out = []
    for module, sql_module in ((community, community_sql), (dump_reports, dump_sql),
                               (answer_reports, answer_reports_sql)):
        for attr in sorted(dir(sql_module)):
            name = attr[: -len("_SQL")].lower()
            if attr.endswith("_SQL") and hasattr(module, name) and not attr.startswith("PROFILE_COLUMNS"):
                out.append((name, getattr(module, name), getattr(sql_module, attr)))
    return out


CASES = _cases()
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,report,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, report, sql):
    path = os.path.join(data_dir(), folder)
    assert_matches_sql(report(spark, path), duck(path), sql)
