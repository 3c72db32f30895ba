import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import (
    date_parts,
    full_name,
    lenient_int,
    position_score,
    race_key,
    round_half_up_ratio,
    strict_date,
)


def test_lenient_int(spark):
    cases = [
        ("7", 7),
        ("12.5", 12),
        ("-0.5", 0),
        ("-3.9", -3),
        ("R", None),
        ("", None),
        ("N/A", None),
        (" 42 ", 42),
        ("+5", 5),
        ("007", 7),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("1e3", None),
        ("5.", 5),
        (".5", 0),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, expected int")
    got = df.select("s", "expected", lenient_int("s").alias("v")).collect()
    assert [(r.s, r.v) for r in got] == [(r.s, r.expected) for r in got]


def test_strict_date(spark):
    df = spark.createDataFrame(
        [("1990-01-05",), ("1990/01/05",), ("",), ("2021-02-30",), (None,), ("1990-1-5",)], "s string"
    )
    got = [r.d for r in df.select(strict_date("s").alias("d")).collect()]
    assert got == [dt.date(1990, 1, 5), None, None, None, None, None]


def test_race_key_and_names(spark):
    df = spark.createDataFrame(
        [
            ("Harbour  Cup", "3", "2001", "A", "B"),
            ("Harbour Cup", "3", "2001", None, "B"),
            ("Tab\tCup", "1", "2001", "A ", "B"),
            (None, "3", "2001", "A", None),
        ],
        "name string, round string, season string, g string, f string",
    )
    got = df.select(race_key("name", "round", "season").alias("k"), full_name("g", "f").alias("n")).collect()
    assert [r.k for r in got] == ["Harbour_Cup32001", "Harbour_Cup32001", "Tab\tCup12001", None]
    assert [r.n for r in got] == ["A B", None, "A  B", None]


def test_round_half_up_ratio_is_exact(spark):
    # 1999/200 = 9.995 exactly: half-up gives 10.0 (binary doubles suggest 9.99)
    df = spark.createDataFrame([(1999, 200), (7004, 1000), (7001, 1000), (-1999, 200), (5, 0)], "s long, n long")
    got = [r.v for r in df.select(round_half_up_ratio("s", "n").alias("v")).collect()]
    assert got == [10.0, 7.0, 7.0, -10.0, None]


def test_position_score_and_date_parts(spark):
    df = spark.createDataFrame([(1,), (10,)], "p int")
    assert [r.s for r in df.select(position_score("p").alias("s")).collect()] == [10, 1]
    parts = spark.range(1).select(date_parts(F.lit("2025-03-02")).alias("d")).first().d
    assert (parts.year, parts.month, parts.day) == ("2025", "03", "02")


def test_column_steps(spark):
    from paddock.operators.columns import cast_columns, filter_batch, stamp_batch, stamp_time, temp_view

    df = spark.createDataFrame([("12.5", "2001-02-03"), ("R", "")], "n string, d string")
    typed = cast_columns(df, {"n": "int", "d": "date"})
    assert [(r.n, r.d) for r in typed.collect()] == [(12, dt.date(2001, 2, 3)), (None, None)]
    day = dt.date(2025, 3, 2)
    stamped = stamp_time(stamp_batch(typed, day), "loaded", dt.datetime(2025, 3, 2, 12, 0))
    assert filter_batch(stamped, day).count() == 2
    assert stamp_batch(typed, day, "file_date", as_text=True).first().file_date == "2025-03-02"
    temp_view(stamped, "stamped_rows")
    assert spark.sql("SELECT count(*) AS n FROM stamped_rows").first().n == 2
