import pytest

from keelhouse.plans import reference_sql
from keelhouse.plans.events import events_open_item_series
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder,jan15,jan31,total", [
    ("sf0.001", 7, 7, 263),
    ("sf0.01", 77, 90, 2690),
])
def test_open_item_series_known_values(spark, folder, jan15, jan31, total):
    rows = events_open_item_series(spark, data_dir(folder)).collect()
    counts = {r.DAY.isoformat(): r.OPEN_ITEMS for r in rows}
    assert len(rows) == 31
    assert counts["2024-01-15"] == jan15 and counts["2024-01-31"] == jan31
    assert sum(counts.values()) == total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_item_series_matches_sql(spark, folder):
    df = events_open_item_series(spark, data_dir(folder))
    assert_same_rows(df, reference_sql("events_open_item_series"), data_dir(folder), ["DAY", "OPEN_ITEMS"])
