"""The hand-worked mart fixture: eight invented sales rows and their nine mart rows."""

import datetime as dt

from martforge.operators.gapfill import forward_fill, gap_fill
from martforge.operators.mart import StagedInputs, build_mart
from martforge.plans.refresh import staged_frames
from martforge.sources.tables import RawInputs
from tests.compare import assert_same_rows

# Made up for the test: a tiny store chain, its prices, traffic, calendar and sales.
STORES = [(1, "Alpha", "North", "A", 1), (2, "Beta", "North", "B", 2), (3, "Gamma", "South", "A", 10)]
OIL = [("2021-01-01", None), ("2021-01-04", 50.0), ("2021-01-05", None), ("2021-01-06", 52.5), ("2021-01-07", None)]
TRAFFIC = [("2021-01-01", 1, 100), ("2021-01-04", 1, 120), ("2021-01-04", 2, 80), ("2021-01-05", 3, 60), ("2021-01-09", 1, 5)]
HOLIDAYS = [
    ("2021-01-01", "Holiday", "National", "Country", "New year", "False"),
    ("2021-01-01", "Event", "National", "Country", 'Match, "final"', "False"),
    ("2021-01-01", "Holiday", "National", "Country", "Same type again", "False"),
    ("2021-01-04", "Holiday", "Regional", "North", "Province day", "True"),
    ("2021-01-05", "Holiday", "Local", "Gamma", "City day", "False"),
    ("2021-01-05", "Additional", "Local", "Gamma", "Second city event", "False"),
    ("2021-01-06", "Work Day", "National", "Country", "Make-up day", "False"),
    ("2021-01-07", "Holiday", "national", "Country", "Wrong case", "False"),
]
SALES = [
    (0, "2021-01-01", 1, "FOOD", 10.0, 0), (1, "2021-01-03", 1, "FOOD", 0.0, None), (2, "2021-01-04", 2, "TOYS", 7.5, 3),
    (3, "2021-01-04", 3, "FOOD", 4.0, None), (4, "2021-01-05", 3, "FOOD", 12.0, 1), (5, "2021-01-06", 9, "TOYS", 1.0, 0),
    (6, "2021-01-07", 1, "TOYS", 2.0, 0), (7, "2021-02-30", 2, "FOOD", 3.0, 0),
]
D = dt.date
EXPECTED = [
    (0, D(2021, 1, 1), 1, "FOOD", 0, 10.0, "A", 1, 100, 50.0, 6, 1, 2021, True, "Event", False, False),
    (0, D(2021, 1, 1), 1, "FOOD", 0, 10.0, "A", 1, 100, 50.0, 6, 1, 2021, True, "Holiday", False, False),
    (1, D(2021, 1, 3), 1, "FOOD", 0, 0.0, "A", 1, 0, None, 1, 1, 2021, False, "None", False, False),
    (2, D(2021, 1, 4), 2, "TOYS", 3, 7.5, "B", 2, 80, 50.0, 2, 1, 2021, False, "None", True, False),
    (3, D(2021, 1, 4), 3, "FOOD", 0, 4.0, "A", 10, 0, 50.0, 2, 1, 2021, False, "None", False, False),
    (4, D(2021, 1, 5), 3, "FOOD", 1, 12.0, "A", 10, 60, 50.0, 3, 1, 2021, False, "None", False, True),
    (5, D(2021, 1, 6), 9, "TOYS", 0, 1.0, None, None, 0, 52.5, 4, 1, 2021, True, "Work Day", False, False),
    (6, D(2021, 1, 7), 1, "TOYS", 0, 2.0, "A", 1, 0, 52.5, 5, 1, 2021, False, "None", False, False),
    (7, None, 2, "FOOD", 0, 3.0, "B", 2, 0, None, None, None, None, False, "None", False, False),
]


def raw_inputs(spark) -> RawInputs:
    return RawInputs(
        sales=spark.createDataFrame(SALES, "id bigint, date string, store_nbr int, family string, sales double, onpromotion int"),
        traffic=spark.createDataFrame(TRAFFIC, "date string, store_nbr int, transactions int"),
        oil=spark.createDataFrame(OIL, "date string, dcoilwtico double"),
        stores=spark.createDataFrame(STORES, "store_nbr int, city string, state string, type string, cluster int"),
        holidays=spark.createDataFrame(HOLIDAYS, "date string, type string, locale string, locale_name string, description string, transferred string"),
    )


def test_golden_mart(spark):
    mart = build_mart(staged_frames(raw_inputs(spark)))
    assert_same_rows(mart.collect(), EXPECTED, "golden mart")


def test_fills_on_fixture(spark):
    oil = staged_frames(raw_inputs(spark)).oil
    fwd = {r.date.day: r.dcoilwtico for r in forward_fill(oil, "date", "dcoilwtico").collect()}
    gap = {r.date.day: r.dcoilwtico for r in gap_fill(oil, "date", "dcoilwtico").collect()}
    assert fwd == {1: None, 4: 50.0, 5: 50.0, 6: 52.5, 7: 52.5}
    assert gap == {1: 50.0, 4: 50.0, 5: 50.0, 6: 52.5, 7: 52.5}


def test_all_null_series_stays_null(spark):
    oil = spark.createDataFrame([(D(2021, 1, d), None) for d in (1, 2, 3)], "date date, dcoilwtico double")
    assert all(r.dcoilwtico is None for r in gap_fill(oil, "date", "dcoilwtico").collect())
