"""Small raw exports built by the tests (made-up names, places and products)."""

from __future__ import annotations

import os

from tillstar.sources.raw import export_schema


def write_exports(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows (business columns, then load_seq) as ``<name>.parquet`` under ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, export_schema(name)).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def small_exports() -> dict[str, list[tuple]]:
    """A tiny shop: two regions, three products, four customers, a handful of orders with dirt."""
    return {
        "raw_stores": [
            ("1", "nordhafen depot", "Nordhafen", "North", 1),
            ("2", "o'neil-mart OUTLET", "Südstadt", "South", 2),
            ("2", "O'NEIL-MART outlet", "Südstadt", "South", 3),
            ("3", "weststand", "Weststadt", None, 4),
            (None, "ghost", "Nowhere", "North", 5),
            ("", "empty", "Nowhere", "North", 6),
        ],
        "raw_products": [
            ("101", "Paper A4", "Paper", "5.00", 1),
            ("102", "  Stapler  ", "Tools", "12.5", 2),
            ("103", "Pen Blue", "Writing", None, 3),
            ("104", "Paper A4", "Paper", "4.8", 4),
            ("", "Orphan", "Paper", "1", 5),
        ],
        "raw_customers": [
            ("1", "Ada Lind", "Nordhafen", "2024-03-05", "Business", 1),
            (" 2 ", "Kim Lee", "  ", "5/3/2024", " Private ", 2),
            ("3", "Lee Kim", None, "05.03.2024", None, 3),
            ("4", "Öz Zoe", "Südstadt", "2024-02-30", "private", 4),
            ("  ", "Nobody", None, None, None, 5),
        ],
        "raw_orders": [
            ("1001", "ada LIND", "1.0", "2024-01-10", "Completed", 1),
            ("1002", "Lee  Kim", "2", "15/01/2024", " shipped ", 2),
            ("1003", "zoe\töz", None, "20.02.2024", "cancelled", 3),
            ("1004", "Unknown Person", "3.0", "2024-04-01", None, 4),
            ("1001", "ada lind", "junk", "TBD", "returned", 5),
            ("1005", "Ada Lind", "1", "2024-04-02", "returned", 6),
            ("  ", "Ada Lind", "1", "2024-04-03", "completed", 7),
            ("1006", "Kim Lee", "2", "not a date", "completed", 8),
        ],
        "raw_order_items": [
            ("5001", "1001", "Paper A4", "2.0", "4.99", 1),
            ("5002", "1001", " Stapler", None, "12.50", 2),
            ("5003", "1002", "Paper A4", "1", "2.675", 3),
            ("5004", "1002", "pen blue", "3.0", "1.10", 4),
            ("5005", "1003", "Pen Blue", "2.9", "1.00", 5),
            ("5006", "1004", "Paper A4", "-1.0", "4.99", 6),
            ("5007", "9999", "Paper A4", "0", None, 7),
            ("5001", "1001", "Paper A4", "5.0", "9.99", 8),
            ("5008", "1005", "Stapler", "1", "12.50", 9),
            ("5009", "1005", "Paper A4", "1", "4.99", 10),
            (" ", "1005", "Paper A4", "1", "4.99", 11),
        ],
    }
