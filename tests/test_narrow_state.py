"""Reports on the CRM's state read only the columns they need, and give what the whole state gives."""

import datetime as dt
import os
import re

from keelhouse import specs
from keelhouse.operators.history import open_version_columns, open_versions
from keelhouse.plans.common import load
from keelhouse.plans.state import OPEN_TEST_COLUMNS, state_at


def test_chosen_columns_equal_those_of_the_whole_state(spark):
    extracts, versions = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "job_extracts", "job_versions")
    whole = state_at(extracts, versions, specs.JOBS, dt.date(2025, 3, 4))
    narrow = state_at(extracts, versions, specs.JOBS, dt.date(2025, 3, 4), OPEN_TEST_COLUMNS)
    assert set(narrow.columns) == {"JOB_ID", *OPEN_TEST_COLUMNS}
    rows = lambda df: sorted(map(str, df.select("JOB_ID", *OPEN_TEST_COLUMNS).collect()))
    assert rows(narrow) == rows(whole) and rows(narrow)
    read = re.findall(r"FileScan parquet \[([^\]]*)\]", narrow._jdf.queryExecution().executedPlan().toString())
    # The feed needs the key, five fields and two that order its records; the history the key, five fields and its dates.
    assert read and all(len(columns.split(",")) <= 8 for columns in read)


def test_tied_open_versions_are_chosen_by_whole_rows(spark):
    """Made-up versions: key 1 has two that start together, 2 an older one, 3 two that differ in another column only."""
    day, end = dt.date(2024, 1, 1), dt.date(9999, 12, 31)
    rows = [(1, "a", "x", day, end), (1, "b", "w", day, end), (2, "new", "x", day, end), (2, "old", "y", dt.date(2023, 1, 1), end),
            (3, "y", "same", day, end), (3, "z", "same", day, end), (4, "closed", "x", day, day)]
    history = spark.createDataFrame(rows, "ID INT, FIRST STRING, SECOND STRING, EFFECTIVE_DATE DATE, END_DATE DATE")
    for kept in (history, history.where("ID != 1")):
        whole = {(r.ID, r.SECOND) for r in open_versions(kept, "ID").collect()}
        assert {(r.ID, r.SECOND) for r in open_version_columns(kept, "ID", ["SECOND"]).collect()} == whole
        assert (1, "w") in whole or kept is not history
