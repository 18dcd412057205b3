"""A tiny hotel source written to a new folder, for load tests.

Every name, id and amount here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from innsight.sources.schemas import SOURCE_SCHEMAS

T1 = dt.datetime(2025, 7, 1, 1, 15)
T2 = dt.datetime(2025, 9, 1, 2, 40)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def base_rows() -> dict[str, list[tuple]]:
    from decimal import Decimal as D
    return {
        "hotels": [
            (1, None, "+1 100", D("4.5"), "Alpha", None, "Ohio", "US", "11111", T1),
            (2, "h2@example.test", "+1 200", None, "Beta", "North", "Kent", "UK", "22222", T1),
            # delta: email set alone (not taken), city changed (never taken)
            (1, "h1@example.test", "+1 100", D("4.5"), "Alpha Town", None, "Ohio", "US", "11111", T2),
            # delta: phone changed -> rating, email and phone follow
            (2, None, "+1 201", D("3.0"), "Beta", "North", "Kent", "UK", "22222", T2),
        ],
        "guests": [
            (10, "Ann", "Lee", "ann@example.test", "1", "C", None, "Ohio", "us", None, T1),
            (11, "Bo", "Ng", "BO@example.test ", "2", "C", "West", "kent", "uk", "9", T1),
            (11, "Bo", "Ng", "BO@example.test ", "2", "C", "West", "kent", "uk", "9", T1),
            (12, "Cy", "Li", "bo@example.test", "3", "C", None, "Bern", "ch", None, T2),
        ],
        "rooms": [
            (100, "Single", 1, D("100.00"), 1, T1),
            (101, "Double", 2, D("150.00"), 1, T1),
            (102, "Suite", 3, D("300.00"), 2, T1),
            (101, "Double", 3, D("150.00"), 1, T2),
            (102, "Suite", 3, D("333.00"), 2, T2),
            (103, "Family", 4, D("200.00"), 2, T2),
        ],
        "hotel_services": [
            (1000, None, "Breakfast", D("10.00"), "Dining", 1, T1),
            (1001, "x", "Shuttle", D("20.00"), "Transport", 2, T1),
            (1001, "x", "Airport Shuttle", D("20.00"), "Transport", 2, T2),
        ],
        "job_titles": [(1, "Manager", D("1.00"), D("2.00"))],
        "departments": [(1, "Front", 1)],
        "employees": [(1, "E", "F", "e@example.test", 1, 1)],
        "bookings": [
            (500, D("10.00"), "Cash", ts("2020-01-01 10:00"), 10, T1),
            (501, D("10.00"), "Card", ts("2020-03-01 00:00"), 11, T1),
            (502, D("10.00"), "Cash", ts("2021-05-01 00:00"), 99, T1),
            (503, D("10.00"), "Cash", ts("2025-08-01 00:00"), 12, T2),
        ],
        "booking_details": [
            (500, 100, 2, ts("2020-01-11 00:00"), ts("2020-01-13 00:00"), 1, T1),
            (500, 101, 3, ts("2020-01-11 00:00"), ts("2020-01-14 00:00"), 2, T1),
            (501, 102, 1, ts("2020-03-01 15:00"), ts("2020-03-02 15:00"), 1, T1),
            (502, 100, 1, ts("2021-06-01 00:00"), ts("2021-06-02 00:00"), 1, T1),
            (501, 100, 1, ts("2009-12-31 00:00"), ts("2010-01-01 00:00"), 1, T1),
            (503, 103, 2, ts("2025-08-10 00:00"), ts("2025-08-12 00:00"), 1, T2),
            (777, 100, 2, ts("2025-06-10 00:00"), ts("2025-06-12 00:00"), 1, T2),
        ],
        "guest_services": [
            (10, 1000, ts("2020-01-11 00:00"), ts("2020-01-11 08:00"), 1, D("10.00"), T1),
            (10, 1000, ts("2020-01-11 00:00"), ts("2020-01-11 19:00"), 2, D("20.00"), T1),
            (11, 1001, ts("2020-03-01 00:00"), ts("2020-03-01 09:00"), 1, D("20.00"), T1),
            (10, 1000, ts("2020-01-11 00:00"), ts("2020-01-11 07:00"), 1, D("10.00"), T2),
            (12, 1001, ts("2025-08-10 00:00"), ts("2025-08-10 09:00"), 1, D("20.00"), T2),
            (10, 9999, ts("2025-08-10 00:00"), ts("2025-08-10 09:00"), 1, D("20.00"), T2),
        ],
    }


def write_source(spark, rows: dict[str, list[tuple]] | None = None) -> str:
    rows = rows or base_rows()
    folder = tempfile.mkdtemp(prefix="innsight-source-")
    for table, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(rows.get(table, []), schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
