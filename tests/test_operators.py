import datetime as dt
import tempfile

from pyspark.sql import functions as F

from keelhouse.operators.filters import filter_log_warnings, open_job_test, retained
from keelhouse.operators.metrics import agg_open_inventory, agg_warning_digest
from keelhouse.plans.contacts import by_created_year
from keelhouse.plans.reconcile import judge
from keelhouse.sources.sinks import read_csv_lossless, write_csv_lossless
from tests.conftest import spark_rows

JOB = "IS_DELETED boolean, STATUS string, NAME string, COMPANY_NAME string, RECORD_TYPE_NAME string"


def test_open_job_test_edges(spark):
    rows = [
        (False, "Open", "Engineer", "Acme", "RPO", True),
        (False, "Open", "Engineer", "Latest Co", "RPO", False),
        (False, "Open", "SALES FUNNEL", "Acme", "RPO", False),
        (False, "Open", "Engineer", "Acme", None, False),
        (False, None, "Engineer", None, "rpo", True),
        (False, "Closed ", "Engineer", "Acme", "Retained", True),
        (False, "ON HOLD", "Engineer", "Acme", "Retained", False),
        (True, "Open", "Engineer", "Acme", "RPO", False),
        (False, "Open", "Engineer", "Corvane Talent Partners", "RPO", False),
        (False, "Open", None, "Training Ltd", "HRPO", False),
    ]
    df = spark.createDataFrame(rows, JOB + ", want boolean")
    assert all(r.got == r.want for r in df.select(open_job_test().alias("got"), "want").collect())


def test_open_count_is_zero_when_nothing_qualifies(spark):
    empty = spark.createDataFrame([], JOB)
    assert agg_open_inventory(empty, open_job_test(), dt.date(2025, 1, 2)).collect()[0].OPEN_INVENTORY == 0


def test_retained_and_archived_split(spark):
    df = spark.createDataFrame([(dt.date(2019, 12, 31),), (dt.date(2020, 1, 1),), (None,)], "CLOSED_DATE date")
    assert [r[0] for r in df.select(retained()).collect()] == [False, True, True]


def test_reconciliation_sides(spark):
    checks = spark.createDataFrame([("a", 5, 5), ("b", 5, 3), ("c", 3, 5)], "ENTITY string, SOURCE_COUNT long, WAREHOUSE_COUNT long")
    got = {(r.ENTITY, r.CHECK_RESULT, r.AHEAD, r.GAP) for r in judge(checks, dt.date(2025, 1, 2)).collect()}
    assert got == {("a", "Equal", None, 0), ("b", "Un-Equal", "source", 2), ("c", "Un-Equal", "warehouse", 2)}


def test_warning_filter_and_digest(spark):
    lines = spark.createDataFrame([
        ("a.log", 1, "WARNING 2025-03-04 10:00:00,000 late rows"),
        ("a.log", 2, "WARNING 2025-03-03 10:00:00,000 yesterday"),
        ("a.log", 3, "WARNING 2025-03-04 10:00:01,000 Atribute missing"),
        ("a.log", 4, "CRITICAL 2025-03-04 10:00:02,000 failed"),
    ], "file_name string, line_no long, line string")
    picked = filter_log_warnings(lines, "2025-03-04")
    assert [r.line_no for r in picked.collect()] == [1]
    digest = agg_warning_digest(picked, "2025-03-04").collect()[0]
    assert digest.N_WARNINGS == 1 and digest.BODY == "a.log: WARNING 2025-03-04 10:00:00,000 late rows"
    clear = agg_warning_digest(picked.where(F.lit(False)), "2025-03-04").collect()[0]
    assert clear.N_WARNINGS == 0 and clear.SUBJECT == "Normal performance for warehouse scripts 2025-03-04"


def test_lossless_csv_round_trip(spark):
    # Made-up text values that CSV writers commonly damage.
    values = [None, "", " padded ", 'say "hi"', "a,b", "line1\nline2", "back\\slash", "tab\there", "Zürich ✓", "\\N "]
    df = spark.createDataFrame([(i, v, 1.0e7 + i / 3, dt.date(9999, 12, 31)) for i, v in enumerate(values)],
                               "i int, s string, x double, d date")
    path = tempfile.mkdtemp(prefix="run-") + "/backup"
    write_csv_lossless(df, path)
    assert spark_rows(read_csv_lossless(spark, path, df.schema)) == spark_rows(df)


def test_small_years_are_dropped_whole(spark):
    def ms(y):
        return int(dt.datetime(y, 6, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(f"003{y}{i:013d}", ms(y), ms(y), False) for y, n in ((2021, 9), (2022, 10)) for i in range(n)]
    from keelhouse.sources import schemas
    base = spark.createDataFrame([], schemas.ddl("contact_records"))
    df = spark.createDataFrame(rows, "Id string, CreatedDate bigint, LastModifiedDate bigint, IsDeleted boolean")
    filled = base.unionByName(df.withColumn("landed_at", F.current_timestamp()), allowMissingColumns=True)
    years = {r.CREATED_YEAR for r in by_created_year(filled, (2021, 2022), min_rows=10).collect()}
    assert years == {2022}


def _nulls_first(v):
    return (v is not None, v or "")


def _spans_by_hand(rows):
    """Spans computed directly: sort each key's distinct versions, cut where the status changes."""
    by_key = {}
    for r in set(rows):
        by_key.setdefault(r[0], []).append(r)
    out = []
    for key, versions in by_key.items():
        versions.sort(key=lambda r: (r[2], r[3], _nulls_first(r[1]), _nulls_first(r[4])))
        spans = []
        for r in versions:
            if not spans or spans[-1][1] != r[1]:
                spans.append([key, r[1], r[2], (r[2], r[3]), 0])
            spans[-1][3] = max(spans[-1][3], (r[2], r[3]))
            spans[-1][4] += 1
        out += [(k, v, start, last[1], n) for k, v, start, last, n in spans]
    return sorted(out, key=_span_order)


def _span_order(r):
    return (r[0], r[2], _nulls_first(r[1]))


def test_value_spans_cross_month_boundaries(spark):
    from keelhouse.operators.history import value_spans
    import random

    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", "c", "d"]:
        start = dt.date(2024, 1, 20) + dt.timedelta(days=rnd.randint(0, 20))
        for _ in range(rnd.randint(1, 40)):
            length = rnd.choice([1, 2, 5, 9, 20, 31, 45])
            rows.append((key, rnd.choice(["Open", "Closed", None]), start, start + dt.timedelta(days=length - 1),
                         rnd.choice(["x", "y", None])))
            start = start + dt.timedelta(days=length)
    # Two versions with the same start and end, ordered by the remaining columns (nulls first), and an exact copy.
    rows += [("e", "Open", dt.date(2024, 3, 31), dt.date(2024, 3, 31), None),
             ("e", "Closed", dt.date(2024, 3, 31), dt.date(2024, 3, 31), "z"),
             ("e", "Closed", dt.date(2024, 4, 1), dt.date(9999, 12, 31), "z"),
             ("e", "Closed", dt.date(2024, 4, 1), dt.date(9999, 12, 31), "z")]
    df = spark.createDataFrame(rows, "K string, STATUS string, EFFECTIVE_DATE date, END_DATE date, NOTE string")
    got = sorted((tuple(r) for r in value_spans(df.dropDuplicates(), "K", ["STATUS"]).select(
        "K", "STATUS", "START_DATE", "END_DATE", "VERSIONS").collect()), key=_span_order)
    assert got == _spans_by_hand(rows)


def test_consecutive_pairs_match_a_sorted_walk(spark):
    from keelhouse.operators.history import consecutive_pairs
    import random

    rnd = random.Random(11)
    rows = []
    for key in ["a", "b", "c"]:
        start = dt.date(2023, 12, 1) + dt.timedelta(days=rnd.randint(0, 40))
        for _ in range(rnd.randint(1, 30)):
            length = rnd.choice([1, 3, 14, 30, 40, 70])
            rows.append((key, rnd.choice(["Open", None]), start, start + dt.timedelta(days=length - 1)))
            start = start + dt.timedelta(days=length)
    df = spark.createDataFrame(rows, "K string, STATUS string, EFFECTIVE_DATE date, END_DATE date")
    got = sorted(((r._prev.STATUS, r._cur.STATUS) for r in consecutive_pairs(df, "K", ["STATUS"]).collect()),
                 key=repr)
    want = []
    for key in ["a", "b", "c"]:
        versions = sorted((r for r in rows if r[0] == key), key=lambda r: r[2])
        want += [(p[1], c[1]) for p, c in zip(versions, versions[1:])]
    assert got == sorted(want, key=repr)
