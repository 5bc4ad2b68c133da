"""Folders of daily logs with missing, damaged and misfiled files.  All lines
are made up for the test, and some files are damaged on purpose."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from lograft.operators.logfiles import audit_log_folder
from lograft.plans.logfiles import log_folder_audit
from lograft.sources.logfiles import is_whole_gzip, list_log_files


def hit(day, n=1):
    return f'192.0.2.{n} - - [{day:02d}/Mar/2012:10:00:00 +0000] "GET /{n} HTTP/1.1" 200 1 "-" "x"'


def put(folder, name, lines, cut=None):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    data = gzip.compress("".join(f"{line}\n" for line in lines).encode())
    with open(f"{folder}/{name}", "wb") as f:
        f.write(data[:cut])


def test_audit_of_a_folder(spark, tmp_path):
    folder = str(tmp_path)
    put(folder, "a/access.log-20120301.gz", [hit(1), hit(1), hit(2), "", "", "no log line"])
    put(folder, "a/access.log-20120303.gz", [])
    put(folder, "b/access.log-20120302.gz", [hit(2, n % 200) + os.urandom(40).hex() for n in range(20_000)], cut=-300_000)
    put(folder, "b/access.log-20120303.gz", [hit(3, n) for n in range(5)])
    put(folder, "b/access.log-20120399.gz", [hit(3)])
    put(folder, "b/other.gz", [hit(3)])
    found = {(r.node, r.log_date.day): tuple(r)[2:] for r in audit_log_folder(spark, folder).collect()}
    lines = found[("b", 2)][2]
    assert 0 < lines < 20_000
    assert found == {
        ("a", 1): (True, False, 6, 3, 1, 2),
        ("a", 2): (False, False, 0, 0, 0, 0),
        ("a", 3): (True, False, 0, 0, 0, 0),
        ("b", 1): (False, False, 0, 0, 0, 0),
        ("b", 2): (True, True, lines, found[("b", 2)][3], 0, 0),
        ("b", 3): (True, False, 5, 0, 0, 0),
    }
    assert found[("b", 2)][3] <= 1  # the line in which the file ends
    others = [r.path.rsplit("/", 1)[1] for r in list_log_files(spark, folder).where("log_date is null").collect()]
    assert sorted(others) == ["access.log-20120399.gz", "other.gz"]
    report = log_folder_audit(spark, folder)
    assert report.columns == ["node", "log_date", "present", "lines", "invalid", "misplaced", "repeated"]
    assert report.where(~report.present).count() == 2 and report.first().log_date >= dt.date(2012, 3, 1)


def test_whole_gzip_files():
    one = gzip.compress(b"x" * 5_000_000 + os.urandom(3000))
    for step in (100, 1 << 20):
        assert is_whole_gzip(one, step) and is_whole_gzip(one + gzip.compress(b"") + one, step)
        assert not any(is_whole_gzip(bad, step) for bad in (b"", one[:-1], one[:100], one + b"tail", b"text", one[:-6] + b"......"))
