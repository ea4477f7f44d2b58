"""Which lines of a landed file are records, on made-up lines and against Python's strict reading of the given ones."""

from __future__ import annotations

import json

import pytest

from songline.operators.raw_lines import broken_lines, line_records, read_lines
from songline.plans import jobs
from songline.schemas import RAW_RECORD
from songline.session import zone_folder
from songline.sources import raw_zone

GOOD = ['{}', ' {"a": 1}\r', '\t{"a": [1, {"b": null}], "a": 2}', '{"a": "\\ud800 \\"  "}', '{"a": -0.5e+3}', '{"": "\x7f"}']
BROKEN = ['{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1} x', '[{}]', 'null', '"a"', '{"a": NaN}', "{'a': 1}", '{a: 1}', '{"a": 1,}',
          '{"a": "\t"}', '{"a": 01}', '{"a": 1.}', '{"a": +1}', '{"a": tru}', '{"a"}', '{"a": 1', '{"a": 1}]', '{"a": 1}, "end"', '{},"end"]',
          '{"a": 1} // x', '﻿{}', ' {}', '\x0b{}', '{"a": "\\x41"}']


def test_made_up_lines(spark):
    rows = [(line, f"f{i}", None) for i, line in enumerate([*GOOD, *BROKEN, "", " \t\r", BROKEN[0]])]
    parsed = read_lines(spark.createDataFrame(rows, "line string, source_file string, landed_at timestamp_ntz"))
    assert sorted(r.line for r in broken_lines(parsed).collect()) == sorted([*BROKEN, BROKEN[0]])
    assert line_records(parsed).count() == len(GOOD)


def test_fields_are_read_whatever_their_type(spark):
    line = '{"artist": "Ana", "track_title": 1999, "album_release_year": "2001", "album": null, "lyrics": ["x"], "more": 1}'
    parsed = read_lines(spark.createDataFrame([(line, "f", None)], "line string, source_file string, landed_at timestamp_ntz"))
    record = line_records(parsed).first()
    assert (record.artist, record.track_title, record.album_release_year, record.album) == ("Ana", "1999", 2001, None)


def is_record(line: str) -> bool:
    def refuse(_):
        raise ValueError

    try:
        return isinstance(json.loads(line, parse_constant=refuse), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_lands_records_and_keeps_broken_lines_apart(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    lines = [r.line.strip(" \t\r\n") for r in spark.read.parquet(f"{data_dir}/raw_file_lines.parquet").collect()]
    broken = jobs.malformed_raw_lines(spark, data_dir)
    assert broken.columns == ["source_file", "line", "landed_at"]
    assert sorted(r.line for r in broken.collect()) == sorted(line for line in lines if line and not is_record(line))
    landed = raw_zone.read_raw_zone(spark, zone_folder(spark, "malformed_raw_lines", data_dir) + "/raw", RAW_RECORD)
    assert landed.count() == sum(map(is_record, lines))
