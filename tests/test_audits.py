import datetime as dt

from paddock.plans import audits
from tests.test_feeds import D1, pages

RES = "race_id string, driver_id string, constructor_id string, circuit_id string, ingestion_date date"


def test_orphan_results_name_every_missing_match(spark):
    results = spark.createDataFrame(
        [
            ("r1", "d1", "t1", "c1", D1),  # joins fully
            ("r1", "ghost", "t1", "c1", D1),  # unknown driver
            ("r1", "d1", "nobody", "c1", D1),  # unknown constructor
            ("r9", "d1", "t1", "c1", D1),  # unknown race, so no circuit either
            ("r2", "d1", "t1", "c2", D1),  # the race's circuit is unknown
            (None, "d1", "t1", "c1", D1),  # a NULL id never matches
        ],
        RES,
    )
    races = spark.createDataFrame([("r1", "c1", D1), ("r2", "cX", D1)], "race_id string, circuit_id string, ingestion_date date")
    circuits = spark.createDataFrame([("c1", D1)], "circuit_id string, ingestion_date date")
    drivers = spark.createDataFrame([("d1", D1)], "driver_id string, ingestion_date date")
    teams = spark.createDataFrame([("t1", D1)], "constructor_id string, ingestion_date date")
    got = {
        (r.race_id, r.driver_id, r.constructor_id): (r.no_race, r.no_circuit, r.no_driver, r.no_constructor)
        for r in audits.orphan_results(results, races, circuits, drivers, teams).collect()
    }
    assert got == {
        ("r1", "ghost", "t1"): (False, False, True, False),
        ("r1", "d1", "nobody"): (False, False, False, True),
        ("r9", "d1", "t1"): (True, True, False, False),
        ("r2", "d1", "t1"): (False, True, False, False),
        (None, "d1", "t1"): (True, True, False, False),
    }


def test_page_completeness_flags_missing_pages_and_repeats(spark):
    def page(total, offset, n):
        return {"total": total, "offset": offset, "CircuitTable": {"Circuits": [{"circuitId": f"c{offset}-{i}"} for i in range(n)]}}

    d2 = D1 + dt.timedelta(days=7)
    rows = [
        (D1, page("2500", "0", 1000)),
        (D1, page("2500", "0", 1000)),  # delivered twice
        (D1, page("2500", "2000", 500)),  # the page at offset 1000 never came
        (d2, page("3", "0", 3)),
    ]
    got = {r.file_date: r for r in audits.page_completeness({"circuits": pages(spark, "circuits", rows)}).collect()}
    first = got[D1]
    assert (first.declared, first.pages, first.distinct_pages, first.records, first.missing_offsets, first.complete) == (
        2500, 3, 2, 1500, 1, False
    )
    second = got[d2]
    assert (second.records, second.missing_offsets, second.complete) == (3, 0, True)


def test_pages_that_differ_in_an_unused_field_are_two_pages(spark):
    schema = "file_date date, MRData struct<total: string, offset: string, CircuitTable: struct<Circuits: array<struct<circuitId: string, code: string>>>>"
    rows = [(D1, ("1", "0", ([("c", code)],))) for code in ("A", "B", "B")]
    assert audits.page_completeness({"circuits": spark.createDataFrame(rows, schema)}).first().distinct_pages == 2


def test_race_deliveries_flag_late_and_corrected_races(spark):
    def result_page(name):
        race = {"season": "2025", "round": "1", "raceName": name, "Circuit": {"circuitId": "c1"},
                "Results": [{"Driver": {"driverId": "d1"}, "Constructor": {"constructorId": "t1"}}]}
        return {"total": "1", "RaceTable": {"Races": [race]}}

    d2, d3 = D1 + dt.timedelta(days=7), D1 + dt.timedelta(days=21)
    result_pages = pages(spark, "results", [(D1, result_page("On Time")), (d3, result_page("On Time")), (d3, result_page("Late"))])
    races = spark.createDataFrame(
        [("On_Time12025", D1 - dt.timedelta(days=1)), ("Late12025", d2 - dt.timedelta(days=5))], "race_id string, race_date date"
    )
    got = {r.race_id: (r.deliveries, r.lag_days, r.late, r.corrected) for r in audits.race_deliveries(result_pages, races).collect()}
    assert got == {"On_Time12025": (2, 1, False, True), "Late12025": (1, 19, True, False)}
