"""Trip logs imported from CSV equal those that were exported."""

import csv
import datetime as dt

import pytest

from wayfarer import schemas
from wayfarer.sources import csv_logs

# Made up: texts that are hard to carry through CSV.
TEXTS = ['[{"distance":1,"price":"","eta":2}]', 'a,b "c" ""', " two\nlines ", "carriage\r\nreturn\r", "\ttab", "back\\slash\\", "né 😀",
         '"', '\\"', "#hash", "null", None]


def export(path, names, rows, extra=()):
    path.mkdir()
    with open(path / "part-0.csv", "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n")
        out.writerow(names)
        out.writerows([["" if v is None else v for v in r] for r in rows])
        f.writelines(line + "\n" for line in extra)
    return str(path)


def test_texts_come_back_unchanged_whatever_the_column_order(spark, tmp_path):
    time = dt.datetime(2018, 10, 1, 7, 8, 9, 123456)
    rows = [(t, i, time) for i, t in enumerate(TEXTS)]
    path = export(tmp_path / "plans.csv", ["plans", "sid", "plan_time"], rows)
    found = csv_logs.read_csv(spark, path, schemas.PLANS)
    assert found.columns == ["sid", "plan_time", "plans", "bad_line"]
    assert {r.sid: (r.plans, r.plan_time, r.bad_line) for r in found.collect()} == {i: (t, time, None) for i, t in enumerate(TEXTS)}
    assert found.where("plans is null").count() == 1


def test_lines_that_do_not_fit_are_kept_whole(spark, tmp_path):
    big = 2**53 + 1
    bad = ["broken", "1,2,3,4,5,6", "x,1.0,2018-10-01 00:00:00,a,b", "7,1.0,yesterday,a,b"]
    path = export(tmp_path / "queries.csv", ["sid", "pid", "req_time", "o", "d"],
                  [(1, f"{big}.0", "2018-10-01 00:00:00", "1,2", ""), (2, None, None, None, None)], bad)
    found = csv_logs.read_csv(spark, path, schemas.QUERIES).collect()
    assert sorted(r.bad_line for r in found if r.bad_line) == sorted(bad)
    assert all(r.sid is r.pid is r.o is None for r in found if r.bad_line)
    assert {(r.sid, r.pid, r.o, r.d) for r in found if not r.bad_line} == {(1, big, "1,2", None), (2, None, None, None)}


def test_a_missing_column_is_reported(spark, tmp_path):
    path = export(tmp_path / "clicks.csv", ["sid", "click_time"], [(1, "")])
    with pytest.raises(ValueError, match="click_mode"):
        csv_logs.read_csv(spark, path, schemas.CHOICES)
