"""Reports that read plain, CSV, delimited and gzip files.  All lines are made up."""

from __future__ import annotations

import gzip
import os

import pytest

from lograft.plans import logfiles, records, text


@pytest.fixture()
def put(tmp_path):
    def write(name, *lines):
        os.makedirs(os.path.dirname(f"{tmp_path}/{name}"), exist_ok=True)
        with (gzip.open if name.endswith(".gz") else open)(f"{tmp_path}/{name}", "wt") as f:
            f.writelines(f"{line}\n" for line in lines)
        return str(tmp_path)

    return write


def test_traffic_by_status(spark, put):
    hit = '192.0.2.1 - - [01/Mar/2012:10:00:00 +0000] "GET /a HTTP/1.1" {} {} "-" "x"'
    put("a/access.log-20120301.gz", hit.format(200, 5), hit.format(200, "-"), "damaged ￿", "")
    folder = put("b/access.log-20120302.gz", hit.format(200, 7), hit.format(404, "-"))
    assert {tuple(r) for r in logfiles.traffic_by_status(spark, folder).collect()} == {(200, 3, 12), (404, 1, 0)}


def test_colours_by_element(spark, put):
    put("names.txt", "e1, Iron", "e1, Eisen", "e2, Tin")
    folder = put("observations.txt", "o1, e1, Red ", "o2, e1, red", "o3, e2, blue, x", "o4, e2", "o5, e9, red")
    assert {tuple(r) for r in records.colours_by_element(spark, folder).collect()} == {("Iron", "red", 2), ("Tin", "blue", 1)}


def test_text_file_stats(spark, put):
    put("a/one.txt", "two words", "")
    folder = put("two.txt.gz", "é")
    assert tuple(text.text_file_stats(spark, folder).first()) == (3, 3, 11)
