"""CSV exports: round trips of odd fields, shuffled columns, several files, and the profile."""

from __future__ import annotations

import os

from parcelstar.sources.csv_exports import import_csv_exports, read_csv_export, write_csv_exports
from parcelstar.sources.raw import read_staging

# Made-up texts with everything that CSV treats specially.
ODD = [None, "", " ", "a\rb", "\r", " pad ", 'q"q', '"', '""', "x\ny", "\n", "\r\n", "back\\", "\\", "a,b", "#c", "\t", "é ", "order_id"]


def test_texts_come_back_unchanged(spark, scratch):
    rows = [(str(i), text, "end") for i, text in enumerate(ODD * 5)]
    table = spark.createDataFrame(rows, "id string, text string, last string")
    folder = os.path.join(scratch, "odd-texts")
    write_csv_exports({"odd": table.repartition(4)}, folder)
    found = read_csv_export(spark, f"{folder}/odd.csv", f"{folder}/records")
    assert sorted(map(tuple, found.select("id", "text", "last").collect())) == sorted(rows)


def test_columns_are_bound_by_each_files_header(spark, scratch):
    folder = os.path.join(scratch, "merchants-export")
    os.makedirs(f"{folder}/merchants.csv")
    for name, text in (("a", 'seller_id,seller_city,seller_state,seller_zip_code_prefix\ns1,"two\nlines",SP,12\ns2,"",,x1\n'),
                       ("b", "seller_state,seller_zip_code_prefix,seller_id,note\nRJ,,s3,new\n")):
        with open(f"{folder}/merchants.csv/{name}.csv", "w", newline="") as f:
            f.write(text)
    found = import_csv_exports(spark, folder, f"{folder}/staging", ("merchants",))
    staged = spark.read.parquet(f"{folder}/staging/merchants").orderBy("seller_id").collect()
    assert [tuple(r) for r in staged] == [("s1", 12, "two\nlines", "SP", None), ("s2", None, "", None, None), ("s3", None, None, "RJ", "new")]
    assert {r["column_name"]: tuple(r)[2:] for r in found.collect()} == {
        "seller_id": (3, 0, 0, 2), "seller_zip_code_prefix": (3, 2, 1, None), "seller_city": (3, 1, 0, 9),
        "seller_state": (3, 1, 0, 2), "note": (3, 2, 0, 3)}


def test_all_tables_come_back(spark, scratch, small_dir):
    given = read_staging(spark, small_dir)
    folder = os.path.join(scratch, "all-exports")
    write_csv_exports({name: df.select(*reversed(df.columns)).repartition(3) for name, df in given.items()}, folder)
    import_csv_exports(spark, folder, f"{folder}/staging")
    for name, df in given.items():
        staged = spark.read.parquet(f"{folder}/staging/{name}")
        assert staged.schema == df.schema, name
        assert staged.exceptAll(df).isEmpty() and df.exceptAll(staged).isEmpty(), name
