from datetime import datetime, timezone

from dockwatch.operators import stations as st
from dockwatch.schemas import STATIONS


def t(hour):
    return datetime(2026, 5, 4, hour, tzinfo=timezone.utc)


def row(sid, hour, name, capacity, state="1", address=None):
    return (sid, 46.0, 6.0, state, "Active", name, address, "0123", "X", "1", "N", False, capacity, t(hour))


def test_current_row_ties_take_nulls_first_then_name_capacity_state(spark):
    rows = [row("a", 8, "Old", 10),
            row("a", 9, "Zed", 5), row("a", 9, None, 30), row("a", 9, "Abe", 1),
            row("b", 9, "Same", 20, state="2"), row("b", 9, "Same", 20, state="1"), row("b", 9, "Same", None),
            row("c", 7, "Gone", 12)]
    got = {r.station_id: r for r in st.station_current(spark.createDataFrame(rows, STATIONS)).collect()}
    assert got["a"].name is None and got["a"].capacity == 30
    assert got["b"].capacity is None
    assert got["c"].name == "Gone" and got["c"].last_seen.hour == 7
    assert got["a"].first_seen.hour == 8 and got["a"].last_seen.hour == 9


def test_changes_skip_ambiguous_loads_and_compare_nulls(spark):
    rows = [row("a", 7, "One", 10), row("a", 8, "One", 10, address="Main St"),
            row("a", 9, "Two", 10), row("a", 9, "Three", 10),  # two versions at 09:00: skipped
            row("a", 10, "Two", 12), row("a", 10, "Two", 12)]  # a repeated identical row counts once
    got = sorted((r.changed_at.hour, r.previous_load.hour, r.column_name, r.old_value, r.new_value)
                 for r in st.station_changes(spark.createDataFrame(rows, STATIONS)).collect())
    assert got == [(8, 7, "address", None, "Main St"), (10, 8, "address", "Main St", None),
                   (10, 8, "capacity", "10", "12"), (10, 8, "name", "One", "Two")]
