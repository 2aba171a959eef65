"""Every report with reference SQL gives the same rows as that SQL, on the small and odd tables."""

import pytest

from retailstar.plans import catalog
from retailstar.plans.warehouse import read_warehouse, write_star
from retailstar.session import run_dir
from retailstar.sources.tables import read_sources, current_sources

from duck import duck_for

WAREHOUSE_REPORTS = {name: (fn, catalog.REFERENCE_SQL[name]) for name, fn in catalog.REPORTS.items()}

_BUILT = {}


def _warehouse(spark, folder):
    if folder not in _BUILT:
        root = run_dir(spark, "test-warehouse")
        write_star(current_sources(read_sources(spark, folder)), root, "2027-01-01 00:00:00")
        _BUILT[folder] = root
    return read_warehouse(spark, _BUILT[folder])


def _same(got, exp):
    return got == exp or sorted(map(repr, got)) == sorted(map(repr, exp))


@pytest.mark.parametrize("name", sorted(WAREHOUSE_REPORTS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    fn, sql = WAREHOUSE_REPORTS[name]
    got = [tuple(r) for r in fn(_warehouse(spark, folder)).collect()]
    exp = [tuple(r) for r in duck_for(folder).execute(sql).fetchall()]
    assert _same(got, exp)
