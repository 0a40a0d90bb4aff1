"""Changes between deliveries, with rows written out by hand."""

import datetime as dt

from citylake.operators.schedule_changes import schedule_changes

FIRST, SECOND, THIRD = (dt.datetime(2024, 1, day) for day in (1, 8, 15))


def test_changes_of_each_delivery(spark):
    rows = [
        (FIRST, "same", 1, "x"), (FIRST, "same", 1, "x"), (FIRST, "same", 2, None), (SECOND, "same", 2, None), (SECOND, "same", 1, "x"),
        (FIRST, "gone", 1, "x"), (SECOND, "new", 1, "x"), (THIRD, "new", 1, None), (THIRD, "same", 1, "x"), (THIRD, "same", 2, None),
        (FIRST, "paired", 1, "x"), (FIRST, "paired", 2, "y"), (SECOND, "paired", 1, "y"), (SECOND, "paired", 2, "x"), (THIRD, "paired", 1, "y"), (THIRD, "paired", 2, "x"),
        (FIRST, "more", 1, "x"), (SECOND, "more", 1, "x"), (SECOND, "more", 3, "x"), (THIRD, "more", 4, "z"), (FIRST, None, 1, None), (SECOND, None, 2, None), (THIRD, None, 2, None),
    ]
    got = {tuple(r)[:3]: r["changed_columns"] for r in schedule_changes(spark.createDataFrame(rows, "extract_time timestamp, id string, n int, name string"), "id").collect()}
    assert got == {
        (SECOND, "gone", "removed"): [], (SECOND, "new", "added"): [], (SECOND, "paired", "changed"): [], (SECOND, "more", "changed"): ["n"],
        (SECOND, None, "changed"): ["n"], (THIRD, "new", "changed"): ["name"], (THIRD, "more", "changed"): ["n", "name"],
    }
