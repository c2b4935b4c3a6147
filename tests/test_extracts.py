"""Text extracts: widths, dates, carriage returns and the written tables, on made-up files."""

import datetime

import pytest
from firmlens.sources.extracts import load_extracts


def _write(folder, name, text):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_extracts_become_tables(spark, tmp_path):
    delivered, output = tmp_path / "delivered", str(tmp_path / "tables")
    _write(delivered, "changeinfo/dt=2017-01-05/part-0", "k\tt\t旧\t新\t2015-03-04\nk\tt\t2016-1-2\ta\rb\tc\r\n\n")
    _write(delivered, "changeinfo/dt=2017-01-05/part-1", "k\tt\n")
    _write(delivered, "branches/extra.txt", "k\t分公司\nk\t\n")
    _write(delivered, "partner/dt=soon/part-0", "a\tb\tc\td\te\tf\tg\n")
    _write(delivered, "unknown/dt=2017-01-05/part-0", "x\n")
    report = sorted(map(tuple, load_extracts(spark, str(delivered), output).collect()))
    assert report == [("branches", None, 2, 2, 0, 0),
                      ("changeinfo", datetime.date(2017, 1, 5), 4, 2, 2, 1), ("partner", None, 1, 0, 1, 0)]
    changes = spark.read.parquet(f"{output}/changeinfo").orderBy("change_date").drop("batch").collect()
    assert [tuple(r) for r in changes] == [("k", "t", "2015-03-04", "旧", "新", True),
                                           ("k", "t", "2016-1-2", "a\rb", "c\r", False)]
    rejected = spark.read.parquet(f"{output}/quarantine").collect()
    assert sorted((r.source, r.expected, r.line) for r in rejected) == [
        ("changeinfo", 5, ""), ("changeinfo", 5, "k\tt"), ("partner", 6, "a\tb\tc\td\te\tf\tg")]
    with pytest.raises(FileNotFoundError):
        load_extracts(spark, str(delivered / "partner"), str(tmp_path / "nothing"))
