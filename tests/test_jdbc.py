"""Database tables come back with the values that were written, read by one task or several."""

import datetime as dt
import uuid

from paddock.operators.quality import preview

SCHEMA = "season int, name string, points double, day date, fresh boolean"


def database() -> str:
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"


def test_a_preview_has_the_first_rows(spark):
    frame = spark.createDataFrame([(i, f"n{i}") for i in range(9, 0, -1)], "id int, name string").repartition(3)
    assert [tuple(row) for row in preview(frame, 3, ("id",)).collect()] == [(1, "n1"), (2, "n2"), (3, "n3")]
