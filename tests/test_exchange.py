"""CSV in and out: values that CSV often damages, columns in any order, repeated runs, and SQL over the tables."""

from __future__ import annotations

import datetime as dt

from bizlens.plans import exchange, tickets
from bizlens.sources.csv import read_csv, write_csv
from bizlens.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows, rows_of


def test_values_survive(spark, tmp_path):
    texts = [' padded\t', 'a,"b"', '"', '\\', '\\"', 'line\nbreak', 'old\rbreak', 'both\r\nbreaks', '\n', '#no comment', ' ', 'NULL', 'ё😀 ', "'", '1.0', ';', None]
    when = dt.datetime(2024, 3, 1, 9, 15, 0, 123456)
    rows = [(i, t, None if i % 3 else t, when) for i, t in enumerate(texts)] * 2 + [(99, None, None, None)]
    df = spark.createDataFrame(rows, "id long, text string, other string, at timestamp_ntz")
    write_csv(df.select("at", "other", "text", "id"), str(tmp_path / "t.csv"))
    back = read_csv(spark, str(tmp_path / "t.csv"), df.schema)
    key = lambda r: (r[0], str(r))
    assert sorted(rows_of(back), key=key) == sorted(rows_of(df), key=key)


def test_import_feeds_other_jobs_and_replaces(spark, root, duck, tmp_path):
    folder, target = str(tmp_path / "exports"), str(tmp_path / "tables")
    for name in exchange.CSV_TABLES:
        table = read_table(spark, root, name)
        write_csv(table.select(*[f"`{c}`" for c in reversed(table.columns)]), f"{folder}/{name}.csv")
    first = rows_of(exchange.import_csv_tables(spark, folder, target))
    assert_same_rows(rows_of(exchange.import_csv_tables(spark, folder, target)), first)
    assert_same_rows(first, duck_rows(duck, exchange.IMPORTED_TABLES_SQL))
    assert rows_of(tickets.ticket_sla_report(spark, target)) == rows_of(tickets.ticket_sla_report(spark, root))


def test_prediction_files(spark, root, duck, tmp_path):
    out = str(tmp_path / "out")
    got = exchange.prediction_csv_export(spark, root, out)
    assert_same_rows(rows_of(got), duck_rows(duck, exchange.PREDICTION_CSV_EXPORT_SQL))
    back = read_csv(spark, f"{out}/review_predictions.csv", "id long, category string, sentiment string")
    assert_same_rows(rows_of(back), rows_of(read_table(spark, root, "review_predictions")))
