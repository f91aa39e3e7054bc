"""Landed-line parsing against a plain Python reading of the same rules, line by line."""

import os
import re

import pytest

from tablelens.plans import landing

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def split_outside_quotes(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


GOOD = '52;"technician";"married";"professional.course";"no";"unknown";"yes";"telephone";"feb";"tue";' \
       '74;6;999;0;"nonexistent";0.1;93.165;-36.3;1.306;5154.1;"no"'

# made-up lines for the test, each bending one rule
MADE_UP = [
    GOOD,
    "﻿" + GOOD,
    GOOD + " \r",
    GOOD.replace('"technician"', '"tech;nician"'),
    GOOD.replace('"technician"', '"tech ""senior"" nician"'),
    GOOD.replace("74;", "+74;", 1),
    GOOD.replace("0.1;", "0,1;", 1),
    GOOD.replace(";6;", ";NA;", 1),
    GOOD.replace(";6;", ";;", 1),
    GOOD + ';"extra"',
    GOOD.rsplit(";", 1)[0],
    "",
    "   \r",
    '"age";"job"',
    "age;job;marital",
    "free text junk " * 50,
    GOOD.replace('"technician"', '"unclosed'),
    GOOD.replace("5154.1", "5154."),
    GOOD.replace("52;", "-3;", 1),
]


def run_lines(spark, lines):
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    typed, rejected, summary = landing.import_lines(df)
    return ({r.line_no: list(r)[2:] for r in typed.collect()},
            {r.line_no: (r.n_fields, r.reason) for r in rejected.collect()},
            summary.first())


def test_numbered_file_keeps_every_byte_under_one_header(spark, tmp_path):
    lines = ['1;"a"\r', " 2;b ", '3;"c ""d"""', "", "4;\t;"]
    numbered = spark.createDataFrame([(n + 1, line) for n, line in enumerate(lines)], "id long, line string")
    landing.write_numbered(numbered.repartition(3), "age;job", str(tmp_path / "out"))
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "out").glob("part-*")))
    assert data.decode() == "ID;age;job\n" + "".join(f"{n + 1};{line}\n" for n, line in enumerate(lines))
