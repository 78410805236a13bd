"""Large CSV files read in splits give the rows that the one-task reader gives.

The texts are made up, with quotes, commas and line breaks where they hurt most.
"""

from __future__ import annotations

import csv
import random
from collections import Counter

import pytest

from scrubjay.sources.csv import scan_csv, sink_csv_quoted
from scrubjay.sources.csv_splits import csv_records, scan_csv_splits
from scrubjay.sources.landing import land_table


@pytest.fixture
def small_splits(spark):
    """Splits of 200 bytes, so that nearly every record crosses a border."""
    names = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def made_file(path, seed: int, end: str = "\n", rows: int = 150) -> None:
    draw = random.Random(seed)
    parts = ["a", "é", ",", '"', "\n", " ", "word", '\n"\n', ",,", "\\", "x" * 90 + "\n", "\n\n\n"]
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=end, quoting=draw.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
        writer.writerow(["id", "Book-Title", "note"])
        for i in range(rows):
            writer.writerow([i, *("".join(draw.choices(parts, k=draw.randint(0, 5))) for _ in range(draw.choice([1, 2, 2, 2, 3])))])


def same(left, right) -> bool:
    assert left.columns == right.columns
    return Counter(map(tuple, left.collect())) == Counter(map(tuple, right.collect()))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_rows_equal_those_of_the_one_task_reader(spark, tmp_path, small_splits, end):
    for seed in range(3):
        made_file(tmp_path / f"{seed}.csv", seed, end)
    split = scan_csv_splits(spark, str(tmp_path))
    assert same(split, scan_csv(spark, str(tmp_path)))
    assert csv_records(spark, str(tmp_path / "0.csv")).filter("header").count() == 1


def test_one_file_is_read_by_many_tasks(spark, tmp_path, small_splits):
    made_file(tmp_path / "one.csv", 1)
    assert spark.read.text(str(tmp_path / "one.csv")).selectExpr("spark_partition_id()").distinct().count() > 20
    assert scan_csv(spark, str(tmp_path / "one.csv")).selectExpr("spark_partition_id()").distinct().count() == 1


def test_a_field_longer_than_several_splits(spark, tmp_path, small_splits):
    text = 'say ""x""\n' * 200
    (tmp_path / "long.csv").write_text(f'id,text\n1,"{text}"\n2,b\n')
    rows = {r.id: r.text for r in scan_csv_splits(spark, str(tmp_path / "long.csv")).collect()}
    assert rows == {"1": text.replace('""', '"'), "2": "b"}


def test_damaged_files_are_refused(spark, tmp_path, small_splits):
    (tmp_path / "odd.csv").write_text('id,text\n1,"open\n2,b\n')
    with pytest.raises(Exception, match="odd number of quotes"):
        scan_csv_splits(spark, str(tmp_path / "odd.csv")).collect()
    folder = tmp_path / "two"
    folder.mkdir()
    (folder / "a.csv").write_text("id,text\n1,a\n")
    (folder / "b.csv").write_text("text,id\na,1\n")
    with pytest.raises(Exception, match="header differs"):
        scan_csv_splits(spark, str(folder)).collect()


def test_landing_a_large_file_gives_the_same_table(spark, data_root, tmp_path):
    books = spark.read.parquet(f"{data_root}/odd/books_raw.parquet")
    sink_csv_quoted(books.coalesce(1), str(tmp_path / "csv"), trim=False)
    for name, large in (("one", False), ("many", True)):
        land_table(spark, str(tmp_path / "csv"), str(tmp_path / name), large_files=large)
    assert same(spark.read.parquet(str(tmp_path / "many")), spark.read.parquet(str(tmp_path / "one")))
