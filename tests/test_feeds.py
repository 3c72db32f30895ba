import datetime as dt
import json

import pytest

from paddock.operators import storage
from paddock.plans import audits
from paddock.plans.feeds import FEEDS, dedupe_batches, typed_records
from paddock.plans.ingest import ingest_feed, read_processed
from paddock.sources.pages import PAGE_FEEDS
from paddock.warehouse import PROCESSED

D1 = dt.date(2025, 3, 2)
D2 = dt.date(2025, 3, 9)


def pages(spark, feed, rows):
    """Pages from (file_date, envelope dict) pairs, read through the declared schema."""
    lines = [json.dumps({"file_date": str(d), "MRData": env}) for d, env in rows]
    return spark.read.schema(PAGE_FEEDS[feed].schema).json(spark.sparkContext.parallelize(lines, 1))


# made up for the test: a page with a doubled space, a repeated driver, a fractional
# point value, a retirement and a race with an empty list
RESULT_PAGE = {
    "total": "3",
    "limit": "1000",
    "offset": "0",
    "RaceTable": {
        "Races": [
            {
                "season": "2001",
                "round": "3",
                "raceName": "Harbour  Cup",
                "Circuit": {"circuitId": "c01"},
                "Results": [
                    {"Driver": {"driverId": "d1"}, "Constructor": {"constructorId": "t02"}, "position": "9", "points": "2"},
                    {"Driver": {"driverId": "d1"}, "Constructor": {"constructorId": "t01"}, "position": "1", "points": "12.5"},
                    {"Driver": {"driverId": "d2"}, "Constructor": {"constructorId": "t02"}, "position": "R", "points": "0"},
                ],
            },
            {"season": "2001", "round": "4", "raceName": "Hill Cup", "Circuit": {"circuitId": "c02"}, "Results": []},
        ]
    },
}


def test_result_page_flattens_types_and_dedupes(spark):
    p = pages(spark, "results", [(D1, RESULT_PAGE)])
    got = dedupe_batches(typed_records(p, FEEDS["results"]), FEEDS["results"]).collect()
    rows = sorted((r.race_id, r.driver_id, r.constructor_id, r.position, r.points) for r in got)
    assert rows == [("Harbour_Cup32001", "d1", "t01", 1, 12), ("Harbour_Cup32001", "d2", "t02", None, 0)]


def test_null_or_empty_lists_give_no_rows(spark):
    p = pages(spark, "results", [(D1, {"total": "0", "RaceTable": {"Races": None}}), (D1, {"total": "0"})])
    assert typed_records(p, FEEDS["results"]).count() == 0
    assert audits.explode_result_records(p).count() == 0


def test_races_keep_latest_date(spark):
    races = [
        {"season": "2001", "round": "1", "raceName": "A", "Circuit": {"circuitId": "c1"}, "date": "2001-03-04"},
        {"season": "2001", "round": "1", "raceName": "A", "Circuit": {"circuitId": "c1"}, "date": "2001-03-11"},
        {"season": "2001", "round": "1", "raceName": "A", "date": None},
    ]
    p = pages(spark, "races", [(D1, {"total": "3", "RaceTable": {"Races": races}})])
    got = dedupe_batches(typed_records(p, FEEDS["races"]), FEEDS["races"]).collect()
    assert [(r.race_id, r.race_date, r.circuit_id) for r in got] == [("A12001", dt.date(2001, 3, 11), "c1")]


def test_empty_snapshot_fails_and_keeps_table(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    ctors = [{"constructorId": "t1", "name": "One", "nationality": "X"}]
    p = pages(
        spark,
        "constructors",
        [(D1, {"total": "1", "ConstructorTable": {"Constructors": ctors}}), (D2, {"total": "0", "ConstructorTable": {"Constructors": []}})],
    )
    ingest_feed(spark, p, "constructors", D1, warehouse)
    with pytest.raises(storage.BatchRejected):
        ingest_feed(spark, p, "constructors", D2, warehouse)
    assert [r.constructor_id for r in read_processed(spark, warehouse, "constructors").collect()] == ["t1"]


def _qual_page(q3):
    entry = {"Driver": {"driverId": "d1"}, "Constructor": {"constructorId": "t1"}, "position": "1", "Q1": "", "Q2": None}
    if q3 is not None:
        entry["Q3"] = q3
    race = {"season": "2005", "round": "2", "raceName": "B", "Circuit": {"circuitId": "c1"}, "QualifyingResults": [entry]}
    return {"total": "1", "RaceTable": {"Races": [race]}}


def test_qualifying_second_batch_without_third_session(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    p = pages(spark, "qualifying", [(D1, _qual_page("1:20.000")), (D2, _qual_page(None))])
    ingest_feed(spark, p, "qualifying", D1, warehouse)
    ingest_feed(spark, p, "qualifying", D2, warehouse)
    got = read_processed(spark, warehouse, "qualifying").collect()
    assert [(r.q1, r.q2, r.q3, r.ingestion_date) for r in got] == [("", None, None, D2)]


def test_new_team_in_later_batch_adds_a_row(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)

    def page(team):
        entry = {"Driver": {"driverId": "d1"}, "Constructor": {"constructorId": team}, "position": "2", "points": "18"}
        return {"total": "1", "RaceTable": {"Races": [{"season": "2003", "round": "1", "raceName": "C", "Circuit": {"circuitId": "c1"}, "Results": [entry]}]}}

    p = pages(spark, "results", [(D1, page("t1")), (D2, page("t2"))])
    ingest_feed(spark, p, "results", D1, warehouse)
    ingest_feed(spark, p, "results", D2, warehouse)
    stored = read_processed(spark, warehouse, "results")
    assert sorted(r.constructor_id for r in stored.collect()) == ["t1", "t2"]
    dup = audits.stored_result_duplicates(stored).collect()
    assert [(r.race_id, r.driver_id, r["count"], list(r.constructors)) for r in dup] == [("C12003", "d1", 2, ["t1", "t2"])]


def test_null_key_batch_is_rejected(spark, warehouse):
    storage.ensure_namespaces(spark, warehouse)
    entry = {"Driver": {"driverId": None}, "Constructor": {"constructorId": "t1"}, "position": "1"}
    page = {"total": "1", "RaceTable": {"Races": [{"season": "2003", "round": "1", "raceName": "C", "Circuit": {"circuitId": "c1"}, "Results": [entry]}]}}
    with pytest.raises(storage.BatchRejected):
        ingest_feed(spark, pages(spark, "results", [(D1, page)]), "results", D1, warehouse)
    assert not spark.catalog.tableExists(warehouse.name(PROCESSED, "results"))


def test_scan_batch_reads_one_dated_raw_folder(spark, tmp_path):
    from paddock.sources.pages import batch_folder, scan_batch

    root = str(tmp_path / "raw")
    for day, cid in ((D1, "c1"), (D2, "c2")):
        folder = batch_folder(root, "RacingArchiveApi", "Circuit", day)
        envelope = {"MRData": {"total": "1", "CircuitTable": {"Circuits": [{"circuitId": cid}]}}}
        spark.createDataFrame([(json.dumps(envelope),)], "value string").write.text(folder)
    assert folder.endswith("/Circuit/year=2025/month=03/day=09")
    got = scan_batch(spark, root, "RacingArchiveApi", "Circuit", D2, PAGE_FEEDS["circuits"].envelope)
    assert [r.MRData.CircuitTable.Circuits[0].circuitId for r in got.collect()] == ["c2"]
