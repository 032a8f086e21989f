import datetime as dt
import json
import random
import tempfile
from pathlib import Path

import pytest
from keelhouse.sources.sinks import sink_append, sink_create, sink_daily_metric, sink_truncate_reload
from keelhouse.sources.tables import scan_record_envelope, scan_record_pages


def test_record_pages_and_envelopes(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    # Made-up CRM records in the shape of landed API pages.
    (folder / "p1.json").write_text(json.dumps([{"Id": "a", "attributes": {"type": "Job__c"}, "Name": "x"},
                                                {"Id": "b", "Name": None}]))
    (folder / "p2.json").write_text(json.dumps([{"Id": "c", "Name": "z"}]))
    pages = scan_record_pages(spark, str(folder), "Id string, Name string")
    assert sorted((r.Id, r.Name) for r in pages.collect()) == [("a", "x"), ("b", None), ("c", "z")]
    env = Path(tempfile.mkdtemp(prefix="run-"))
    (env / "r.json").write_text(json.dumps({"totalSize": 2, "done": True, "records": [{"Id": "s1"}, {"Id": "s2"}]}))
    recs = scan_record_envelope(spark, str(env), "STRUCT<Id: STRING>")
    assert sorted(r.Id for r in recs.collect()) == ["s1", "s2"]


def test_sink_modes(spark):
    root = tempfile.mkdtemp(prefix="run-")
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    sink_create(df, f"{root}/t")
    with pytest.raises(Exception):
        sink_create(df, f"{root}/t")
    assert sink_append(df, f"{root}/t").count() == 2
    wider = spark.createDataFrame([(2, "b")], "n long, s string")
    reloaded = sink_truncate_reload(wider, f"{root}/t")
    assert reloaded.schema["n"].dataType.simpleString() == "int" and reloaded.count() == 1
    day = dt.date(2025, 3, 4)
    one = spark.createDataFrame([(day, 5)], "EFFECTIVE_DATE date, OPEN_INVENTORY long")
    other = spark.createDataFrame([(day + dt.timedelta(days=1), 7)], "EFFECTIVE_DATE date, OPEN_INVENTORY long")
    sink_daily_metric(one, f"{root}/series")
    sink_daily_metric(other, f"{root}/series")
    rerun = spark.createDataFrame([(day, 6)], "EFFECTIVE_DATE date, OPEN_INVENTORY long")
    series = sink_daily_metric(rerun, f"{root}/series")
    assert sorted((r.EFFECTIVE_DATE, r.OPEN_INVENTORY) for r in series.collect()) == [(day, 6), (day + dt.timedelta(days=1), 7)]
