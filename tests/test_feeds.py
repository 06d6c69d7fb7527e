"""Feed-line parsing against a plain-Python reading of the same rules."""

import datetime as dt
import re

import pytest

from ridelake.schemas import FEED_HEADER, RAW_FIELDS
from ridelake.sources.tables import read_table

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _clean(f):
    f = f.strip(" ")
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].strip(" ")
    return f or None


def _time(f):
    if not TIME.fullmatch(f):
        return None
    try:
        return dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_classify(line):
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    if text == FEED_HEADER:
        return "header", None
    parts = text.split(",")
    if len(parts) != len(RAW_FIELDS):
        return "rejected", "field_count"
    for raw, (_, dtype) in zip(parts, RAW_FIELDS):
        f = _clean(raw)
        if f is None:
            continue
        kind = dtype.simpleString()
        if kind == "int" and not (INT.fullmatch(f) and -(2**31) <= int(f) < 2**31):
            return "rejected", "bad_integer"
        if kind == "double" and not DEC.fullmatch(f):
            return "rejected", "bad_decimal"
        if kind == "timestamp_ntz" and _time(f) is None:
            return "rejected", "bad_time"
    return "record", None


# Made-up lines for the test, covering the odd shapes a feed can deliver.
GOOD = "2,2020-01-26 07:43:21,2020-01-26 07:47:23,1,1.19,1,N,161,60,2,8.00,0.50,0.50,0.00,0.00,0.30,11.80,2.50"
MADE_UP_LINES = [
    "", "\r", FEED_HEADER, FEED_HEADER + "\r", GOOD, GOOD + "\r", GOOD + "\r\r",
    GOOD.replace(",N,", ', "N" ,'), GOOD.replace(",N,", ',"",'), GOOD.replace("161", " 161 "),
    GOOD.replace("8.00", "12,50"), GOOD.replace("8.00", "$9.50"), GOOD.replace("8.00", "1e400"),
    GOOD.replace("8.00", "-8"), GOOD.replace("8.00", ".5"), GOOD.replace("8.00", "5."),
    GOOD.replace("2020-01-26 07:43:21", "not a time"), GOOD.replace("2020-01-26 07:43:21", "2020-02-30 10:00:00"),
    GOOD.replace("2020-01-26 07:43:21", "2020-13-45 25:61:00"), GOOD.replace("2020-01-26 07:43:21", "2020-1-5 7:00:00"),
    "2147483648" + GOOD[1:], "-2147483648" + GOOD[1:], "0000000000001" + GOOD[1:], "+1" + GOOD[1:],
    GOOD[:40], "x" * 300 + "é", ",,,,,,,,,,,,,,,,,", GOOD.replace(",1,N,", ",١,N,"),
]


def test_rejected_lines_by_file(spark, data_root):
    from collections import Counter

    from ridelake.operators.reports import rejected_lines_by_file

    lines = read_table(spark, f"{data_root}/odd", "feed_lines")
    want = Counter()
    for r in lines.collect():
        kind, reason = brute_classify(r["line"])
        if kind == "rejected":
            want[(r["file_name"], reason)] += 1
    got = {(r["file_name"], r["reason"]): r["lines"] for r in rejected_lines_by_file(lines).collect()}
    assert got == dict(want)
