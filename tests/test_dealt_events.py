"""Change events dealt by source table, and the layouts read from their schemas.
All events are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrameWriter
from test_unusual_inputs import EVENT, TODO, event

from stowline.operators import cdc
from stowline.session import work_folder

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def test_columns_are_listed_from_distinct_schemas(spark, monkeypatch):
    """Events are told apart by schema before any is unfolded into its columns."""
    rich = TODO | {"mail": "string"}
    events = [event(n, {"id": n}, rich if n % 5 == 4 else TODO) for n in range(20)]
    events += [("{}", "{}", "t", 0, 20), (None, events[0][1], "t", 0, 21), ("{}", None, "t", 0, 22), events[3]]
    frame, plans = spark.createDataFrame(events, EVENT), []
    collect = type(frame).collect

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return collect(df)

    monkeypatch.setattr(type(frame), "collect", planned)
    layouts = cdc.derive_layouts(frame)
    fields = tuple((name, kind, None) for name, kind in rich.items())
    assert layouts == {("public", "todos"): cdc.RowLayout(fields, ("id",))}
    (plan,) = plans
    assert "HashAggregate" in plan.partition("Generate posexplode")[2]  # what stands below it runs first


def test_events_are_dealt_without_sorting(spark, monkeypatch):
    settings, write = [], DataFrameWriter.parquet

    def written(writer, path, *options):
        settings.append(int(spark.conf.get(OPEN_FILES)))
        write(writer, path, *options)

    monkeypatch.setattr(DataFrameWriter, "parquet", written)
    before = spark.conf.get(OPEN_FILES)
    tables = [f"t{n}" for n in range(2 * cdc.OPEN_FILES + 1)]  # one task meets more than it keeps open
    events = [event(n, {"id": n}, table=table) for n, table in enumerate(tables * 3)]
    odd = [("{}", "{}", "t", 0, 90), (None, events[0][1], "t", 0, 91), events[5]]  # no source, no key, a repeat
    changes = spark.createDataFrame([*events, *odd, ("{}", None, "t", 0, 92)], EVENT).coalesce(1)
    dealt = cdc.stage_by_source(changes, work_folder(spark, "dealt"))
    assert settings == [cdc.OPEN_FILES] and spark.conf.get(OPEN_FILES) == before
    assert Counter(map(tuple, dealt.drop(*cdc.SOURCE_COLUMNS).collect())) == Counter([*events, *odd])
    for n, table in enumerate(tables[1:5], 1):
        got = cdc.events_of(dealt, "public", table, "srv").collect()
        assert Counter(map(tuple, got)) == Counter(e for e in [*events, *odd[2:]] if e[4] % len(tables) == n)
