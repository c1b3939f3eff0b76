"""CSV files cut into splits at any place give the rows that were written."""

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from shiftwise.sources.csv_files import CSV_OPTIONS, _fixed_splits, read_csv_files


def _by_one_task(spark, path):
    return spark.read.options(**CSV_OPTIONS).option("header", True).csv(path)


@pytest.mark.parametrize("end,name", [("\n", 'first, "quoted"\nname'), ("\r\n", "name")])
def test_any_split_size_gives_the_same_rows(spark, scratch, end, name):
    # Made-up fields with the characters that CSV treats specially, and records longer than a split.
    rng = random.Random(5)
    pieces = ["a", 'say "no"', "x,y", "line\nbreak", "\n\n", '"', "", " pad ", "é", "\r\n", "long " * 30]
    path = os.path.join(scratch, "t.csv")
    rows = [[str(i), "".join(rng.choices(pieces, k=rng.randint(0, 4))), rng.choice(pieces)] for i in range(40)]
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=end).writerows([["id", name, "last"], *rows])
    expected = [tuple(value or None for value in row) for row in rows]
    for split_bytes in (37, 211, 1 << 20):
        got = read_csv_files(spark, path, split_bytes)
        assert got.columns == ["id", name, "last"]
        assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0]), split_bytes


def test_one_file_is_read_by_many_tasks(spark, scratch):
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as out:
        out.write("id,comment\n" + "".join(f'{i},"one\ntwo ""{i}"""\n' for i in range(400)))
    tasks = _fixed_splits(spark, 1024).read.text(path).select(F.spark_partition_id()).distinct().count()
    assert tasks > 8
    assert sorted(read_csv_files(spark, path, 1024).collect()) == sorted(_by_one_task(spark, path).collect())


def test_folders_short_rows_and_files_with_only_a_header(spark, scratch):
    folder = os.path.join(scratch, "t.csv")
    os.makedirs(folder)
    for name, text in {"a.csv": "id,c\n1\n\n2,x,extra\n", "b.csv": 'id,c\n3,"y', "c.csv": "id,c\n", "d.csv": "id,c\n4,z"}.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    got = read_csv_files(spark, folder, 5).collect()
    assert sorted(map(str, got)) == sorted(map(str, _by_one_task(spark, folder).collect()))


def test_rows_are_saved_in_less_space_than_their_text(spark, scratch):
    rng = random.Random(3)
    values = [f"made-up value {rng.random()}" for _ in range(50)]
    path = os.path.join(scratch, "t.csv")
    with open(path, "w") as out:
        out.write("a,b,c\n" + "".join(",".join(rng.choices(values, k=3)) + "\n" for _ in range(20000)))
    saved = os.path.join(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"), "shiftwise")
    before = set(os.listdir(saved)) if os.path.isdir(saved) else set()
    assert read_csv_files(spark, path).count() == 20000
    new = [os.path.join(saved, folder) for folder in set(os.listdir(saved)) - before]
    size = sum(os.path.getsize(os.path.join(folder, f)) for folder in new for f in os.listdir(folder))
    assert 0 < size < os.path.getsize(path) / 10
