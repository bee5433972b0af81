"""Delivered CSV files: validation and typed loads, against a character-level parser."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import lenient_float_ref, lenient_int_ref, parse_delivered_file
from reelcat.functions import lenient_float, lenient_int

LINE_SCHEMA = "file_name string, line_no bigint, line string"

# Made-up delivery exercising quoting, CRLF, blank lines and broken files.
MADE_UP = {
    "movies_a.csv": [
        "id,name,year,rank",
        '1,"Heat, the Movie",1995,8.2',
        '2,"She said ""hi""",1990,7.0\r',
        "",
        '3,"Two',
        'lines",2001,x',
        "4,,,",
        "5,Plain,+12,0x1.8p1",
        "6,Big,99999999999999999999,1e999",
        "7,Nan,-3,NaN",
        " 8,Space, 1990,1.0d",
    ],
    "movies_b.csv": ["id,name,year,rank", '9,bad"quote,2000,1.0', "10,ok,2000,1.0"],
    "actors_a.csv": ["id,first,last,gender", "1,Ann,Lee,F", "2,Bob,,M", "3,Cy,Dee"],
    "genres_a.csv": ["movie_id,genre", "1,Drama", "1,Drama", '2,"Unclosed'],
    "roles_a.csv": ["actor_id,movie_id,role", "1,1,Hero", "1,1,Hero", "2,99,", "x,1,Ghost"],
}


def _made_up_lines(spark):
    rows = [(f, i + 1, t) for f, ls in MADE_UP.items() for i, t in enumerate(ls)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _expected(lines_by_file):
    """Per file: (valid, first_bad_line, records) and the data records."""
    out = {}
    for name, lines in lines_by_file.items():
        records, bad = parse_delivered_file(lines)
        out[name] = (bad is None, bad, len(records) - 1 if bad is None else None, records[1:] if bad is None else [])
    return out


def _by_file(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return files


def test_lenient_casts(spark):
    # Made-up number texts covering the loader's rules.
    texts = ["12", "+7", "-0", " 12", "1e3", "", "x", "99999999999999999999", "-99999999999999999999",
             "1.5", ".5", "5.", "-2.5e-3", "0x1p-2", "0X.8P1", "0xp1", "inf", "-Infinity", "NaN", "1.0d", "1e400", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", lenient_int("t").alias("i"), lenient_float("t").alias("f")).collect()
    for r in got:
        assert r["i"] == lenient_int_ref(r["t"]), r
        want = lenient_float_ref(r["t"])
        assert (r["f"] is None and want is None) or r["f"] == want, r
