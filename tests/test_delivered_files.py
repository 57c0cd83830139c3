"""Reading delivered files keeps exact line numbers when files are split across tasks."""

from __future__ import annotations

import os

from bourse.sources import delivered


def _write(path: str, lines: list[str], crlf: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + end)


def test_line_numbers_survive_small_splits(spark, scratch):
    # Made-up delivered files: one large file split many times, one small CRLF file.
    header = "ticker,open,close,adj_close,low,high,volume,date,exchange,name,sector,industry"
    big = [header] + [f'T{i:05d},1.0,2.0,2.0,1.0,3.0,{i},2004-3-7,NYSE,"CO {i}, INC.",TECH,TOOLS' for i in range(6000)]
    small = [header, "AAA,1,2,2,1,3,5,2004-03-08,NYSE,A CO,TECH,TOOLS", "", "junk"]
    folder = os.path.join(scratch, "delivered")
    _write(os.path.join(folder, "incoming", "big.csv"), big)
    _write(os.path.join(folder, "incoming", "small.csv"), small, crlf=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = delivered.read_delivered_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 20
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {("incoming/big.csv", i + 1): t for i, t in enumerate(big)}
    expected.update({("incoming/small.csv", i + 1): t + "\r" for i, t in enumerate(small)})
    assert got == expected
    parsed = delivered.classify_lines(lines)
    kinds = {(r.file_name, r.line_no): r.kind for r in parsed.collect()}
    assert kinds[("incoming/small.csv", 2)] == "accepted" and kinds[("incoming/small.csv", 3)] == "blank"
    assert kinds[("incoming/small.csv", 4)] == "rejected"
    assert sum(1 for k in kinds.values() if k == "accepted") == 6001
