"""Reports from CSV files: line endings and the order of columns don't matter. All rows are made up."""

from __future__ import annotations

import os

from shelfstat.plans.csv_reports import publish_reports_from_csv

SALES = [
    "Store,Dept,Date,Weekly_Sales,IsHoliday",
    "1,1,2021-02-12,100.50,TRUE",
    "1,2,2021-02-12,-0.50,true",
    "2,1,02/12/2021,7,False",
    "2,1,2021-02-19,oops,FALSE",
]
STORES = ["Store,Type,Size", "1,A,100", "2, b ,200", "2,B,200"]
FEATURES = [
    "Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,MarkDown5,CPI,Unemployment,IsHoliday",
    "1,2021-02-12,40.5,3.1,NA,2,3,4,5,200.10,7,TRUE",
    "2,2021-02-12,50.5,3.3,1,2,3,4,5,200.1,NA,FALSE",
]


def _write(folder: str, name: str, lines: list[str], ending: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as file:
        file.write(ending.join(lines) + ending)
    return folder


def _reversed(lines: list[str]) -> list[str]:
    return [",".join(reversed(line.split(","))) for line in lines]


def test_line_endings_and_column_order_do_not_matter(spark, scratch_dir):
    found = []
    for name, ending, order in (("a", "\n", list), ("b", "\r\n", _reversed)):
        root = f"{scratch_dir}/{name}"
        sales = _write(f"{root}/sales", "one", SALES, ending)
        # Two files of one folder may order their columns differently.
        stores = _write(f"{root}/stores", "one", order(STORES[:2]), ending)
        _write(stores, "two of 100%2", [STORES[0], *STORES[2:]], ending)
        features = _write(f"{root}/features", "one", order(FEATURES), ending)
        values = publish_reports_from_csv(spark, sales, stores, features, f"{root}/out")
        found.append({tuple(r) for r in values.collect()})
        assert [r.reason for r in spark.read.parquet(f"{root}/out/quarantine").collect()] == ["amount"]
        assert {"high_store_holiday_count", "store_type_job", "types_by_sales"} <= set(os.listdir(f"{root}/out"))
    assert found[0] == found[1]
    values = {(r[0], *[k for k in r[1:11] if k is not None]): r[12] for r in found[0] if r[0] != "markdown_year_job"}
    assert values["store_type_job", "A"] == 100.0 and values["store_type_job", "B"] == 14.0
    assert values["weekly_date_job",] == 7.0 and values["cpi_job", 200.1] == 100.0
