"""Every job that has reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import importlib

import pytest

from tests.helpers import assert_same_rows, duck

MODULES = [
    "clickwise.plans.daily_reports",
    "clickwise.plans.audience",
    "clickwise.plans.insights",
    "clickwise.plans.records",
    "clickwise.plans.maintenance",
    "clickwise.plans.campaigns",
]


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for attr in dir(mod):
            if attr.startswith("run_"):
                name = attr[len("run_"):]
                if hasattr(mod, name.upper() + "_SQL"):
                    out.append((mod_name, name))
    return out


CASES = _cases()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod_name,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, mod_name, name):
    data_dir = str(data_root / folder)
    mod = importlib.import_module(mod_name)
    got = getattr(mod, "run_" + name)(spark, data_dir).collect()
    expected = duck(data_dir).execute(getattr(mod, name.upper() + "_SQL")).fetchall()
    assert_same_rows(got, expected, name)
