"""Every grid job against the same result computed by DuckDB from plain SQL."""

import pytest

from oracle import assert_same
from quarry.plans import grid

NAMES = [
    "grid_readings_load_validate", "grid_latest_readings", "grid_hourly_cube",
    "grid_local_time_alignment", "grid_daily_rollup", "grid_daily_generation_report",
    "grid_demand_hour_profile", "grid_demand_trend_fit", "grid_readings_quality",
    "grid_area_demand_by_hour", "grid_energy_balance_report", "grid_restatement_report",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    df = getattr(grid, name)(spark, folder)
    assert_same(df, folder, getattr(grid, name.upper() + "_SQL"))


def test_series_matrix_holds_daily_totals(spark, small):
    wide = grid.grid_series_matrix(spark, small, "2021-02-07", "2021-02-14")
    daily = {(r.type, r.respondent, str(r.day)): r.total
             for r in grid.grid_daily_rollup(spark, small).collect()}
    rows = wide.collect()
    assert rows and len(wide.columns) == 2 + 7
    for r in rows:
        for day in wide.columns[2:]:
            assert r[day] == daily[(r.type, r.respondent, day)]
