from decimal import Decimal as D

import pytest

from innsight.operators.planning import revenue_forecast, staff_cost_report
from innsight.plans import jobs

FACTS = ("hotel_key long, date_key int, calculated_booking_amount decimal(12,2)", "hotel_key long, date_key int, facility_total_amount decimal(12,2)")


def forecast(spark, rows, last_month="2024-12"):
    room, facility = (spark.createDataFrame(part, schema) for part, schema in zip((rows, rows[:0]), FACTS, strict=True))
    hotels = spark.createDataFrame([(k, 10 * k) for k in range(1, 5)], "hotel_key long, hotel_id long")
    return {(r["hotel_id"], r["year"], r["month"]): (r["kind"], r["actual"], r["predicted"])
            for r in revenue_forecast(room, facility, hotels, last_month).collect()}


def test_forecast_follows_seasons_and_sees_no_later_rows(spark):
    # made-up hotels: two with a busy July, one that opens in the test year, one that opens after it
    rows = [(h, y * 10000 + m * 100 + 5, D(h * (500 if m == 7 else 100))) for h in (1, 2) for y in (2021, 2022, 2023, 2024) for m in range(1, 13)]
    rows.append((3, 20240310, D(60)))
    found = forecast(spark, [*rows, (4, 20250101, D(9)), (1, 20250101, D(9999))])
    assert len(found) == 3 * 24 and {k[0] for k in found} == {10, 20, 30}
    assert found[10, 2024, 7] == ("test", D(500), pytest.approx(500)) and found[20, 2024, 1] == ("test", D(200), pytest.approx(200))
    assert found[30, 2024, 3] == ("test", D(60), 0.0) and found[30, 2024, 4] == ("test", D(0), 0.0)
    assert found[10, 2025, 7][:2] == ("forecast", None) and found[10, 2025, 7][2] == pytest.approx(500, rel=0.1)
    changed = forecast(spark, [(h, day, amount * 7 if day > 20240000 else amount) for h, day, amount in rows])
    assert all(changed[k][2] == v[2] for k, v in found.items() if v[0] == "test")


def test_forecast_beats_last_years_figures(spark, data_dir):
    rows = jobs.revenue_forecast(spark, f"{data_dir}/sf0.01").where("kind = 'test'").collect()
    monthly = {(r["hotel_id"], r["year"], r["month"]): r["actual"] for r in rows}
    before = jobs.revenue_forecast(spark, f"{data_dir}/sf0.01", "2024-07").where("kind = 'test'").collect()
    naive = sum(abs(monthly[r["hotel_id"], r["year"] + 1, r["month"]] - r["actual"]) for r in before)
    assert sum(abs(r["predicted"] - float(r["actual"])) for r in rows) < 0.9 * float(naive)


def test_staff_without_job_or_department(spark):
    # made-up staff: employee 2 has an unknown job, 3 an unknown department; hotel 8 earns nothing
    employees = spark.createDataFrame([(1, 1, 5), (2, 9, 5), (3, 1, 99), (4, 1, 6)], "employee_id long, job_id long, department_id long")
    departments = spark.createDataFrame([(5, 7), (6, 8)], "department_id long, hotel_id long")
    job_titles = spark.createDataFrame([(1, D(10), D(30))], "job_id long, min_salary decimal(10,2), max_salary decimal(10,2)")
    revenue = spark.createDataFrame([(7, D(200))], "hotel_id long, total_revenue decimal(23,2)")
    rows = {tuple(r) for r in staff_cost_report(employees, departments, job_titles, revenue).collect()}
    assert rows == {(7, 2, D(10), D(30), D(200), 100.0, 5.0, 15.0), (8, 1, D(10), D(30), D(0), 0.0, None, None)}
