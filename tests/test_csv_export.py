import os

import pytest

from rawdata import small_exports, write_exports

from tillstar.plans.pipeline import run_star_schema
from tillstar.plans.star import Star, build_star
from tillstar.sources.raw import EXPORT_COLUMNS, csv_records, parse_csv_files, read_csv_export
from tillstar.sources.warehouse import Warehouse


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_export_keeps_text_empties_and_file_order(spark, scratch):
    # made-up store rows; the third has an unquoted empty and a quoted empty field
    path = write(
        scratch,
        "stores.csv",
        'Store,Title,City,Region\n'
        '3,weststand,Weststadt,West\n'
        '1,"o""neil, depot",Nordhafen,North\n'
        '2,,"",\n'
        ' 4 ,  padded  ,Südstadt,South\n',
    )
    rows = read_csv_export(spark, path, EXPORT_COLUMNS["raw_stores"]).orderBy("load_seq").collect()
    assert [r.load_seq for r in rows] == [1, 2, 3, 4]
    assert [r.store_id for r in rows] == ["3", "1", "2", " 4 "]
    assert rows[1].title == 'o"neil, depot'
    assert rows[2].title is None and rows[2].city == "" and rows[2].region is None
    assert rows[3].title == "  padded  "


def test_csv_export_rejects_ragged_rows(spark, scratch):
    path = write(scratch, "bad.csv", "Store,Title,City,Region\n1,a,b,c\n2,a,b\n")
    with pytest.raises(Exception):
        read_csv_export(spark, path, EXPORT_COLUMNS["raw_stores"]).collect()


def test_files_in_a_table_are_numbered_in_file_order(spark):
    # made-up files: mixed line ends, a break within quotes, a header with a stray quote, no last line end
    files = [(2, 'a,"b\n5,x,"two\nlines",\n5,x,"two\nlines",'), (1, 'h\r\n7, y ,"","a ""b"", c"\r\n'), (3, "only a header"), (4, None)]
    got = parse_csv_files(spark.createDataFrame(files, "file_id bigint, content string"), "raw_stores")
    assert [tuple(r) for r in got.orderBy("load_seq").collect()] == [
        ("7", " y ", "", 'a "b", c', 1), ("5", "x", "two\nlines", None, 2), ("5", "x", "two\nlines", None, 3)
    ]
    for ragged in ("h\n1,2,3\n", "h\n1,2,3,4,5\n"):
        with pytest.raises(Exception, match="values, not 4"):
            parse_csv_files(spark.createDataFrame([(1, ragged)], "file_id bigint, content string"), "raw_stores")


def test_csv_folder_builds_the_same_star_as_parquet(spark, scratch):
    exports = small_exports()
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    for name, rows in exports.items():
        lines = [",".join(map(field, r[:-1])) for r in sorted(rows, key=lambda r: r[-1])]
        write(scratch, f"{name}.csv", "\n".join(["header", *lines]) + "\n")
    warehouse = Warehouse(spark, f"{scratch}/from-csv")
    run_star_schema(spark, scratch, warehouse, csv=True)
    expected = build_star(spark, write_exports(spark, f"{scratch}/raw", exports), f"{scratch}/from-parquet")
    assert sorted(map(str, Star(warehouse).fact.collect())) == sorted(map(str, expected.fact.collect()))


def test_carriage_return_within_a_value_is_kept(spark, scratch):
    # made-up stores with damaged titles
    text = 'Store,Title\r\n1,"a\rb"\r\n2,c\rd\r\n3,"e\r\nf"\r\n,""\r'
    assert list(csv_records(text, 2)) == [["1", "a\rb"], ["2", "c\rd"], ["3", "e\r\nf"], [None, ""]]
    path = write(scratch, "returns.csv", "Store,Title,City,Region\n1,a\rb,c,d\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_export(spark, path, EXPORT_COLUMNS["raw_stores"]).collect()
