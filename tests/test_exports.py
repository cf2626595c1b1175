"""Every line of the regional exports is accounted for, and the lake holds what counts as loaded."""

from __future__ import annotations

import os

from clickstar.plans.exports import extract_exports
from clickstar.sources.events import EXPORT_HEADER
from clickstar.sources.lake import read_event_lake


def line(time="2024-01-05 10:00:00 UTC", kind="purchase", price="10.10", brand="acme", user="u"):
    return f"{time},{kind},1,2,a.b.c.d.e,{brand},{price},{user},s"


def write(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("".join(f"{text}\n" for text in lines))


def test_every_line_has_one_fate(spark, scratch):
    # Made-up export lines, some deliberately damaged.
    exports, lake = os.path.join(scratch, "exports"), os.path.join(scratch, "lake")
    write(exports, "north/2024-Jan.csv", [
        EXPORT_HEADER, "", "\r", EXPORT_HEADER + "\r",  # skipped
        line(), line() + "\r", line() + ",surplus", line(time=" 2024-01-05T10:00:00Z "),  # loaded, three copies
        line(kind=""), line(kind=""), line(kind="view", brand='"a ""b"", c"'),  # loaded, a copy, loaded
        line(price='"12,50"'), line(price="oops"), line(user=""), "x", line(time="2024-01-32 10:00:00 UTC"),
        line(time="2024-02-01 00:00:00 UTC"), line(time="2023-01-05 10:00:00 UTC")])
    write(exports, "south/2024-Jan.csv", [line()])  # a copy in another file counts
    write(exports, "south/2024-Feb.csv", [EXPORT_HEADER])
    expected = [("north/2024-Jan.csv", 18, 4, 5, 2, 4, 3, 10.1), ("south/2024-Feb.csv", 1, 1, 0, 0, 0, 0, 0.0),
                ("south/2024-Jan.csv", 1, 0, 0, 0, 0, 1, 10.1)]
    for _ in range(2):
        assert sorted(map(tuple, extract_exports(spark, exports, lake).collect())) == expected
        rows = read_event_lake(spark, lake).collect()
        assert len(rows) == 4 and {(r.category_level_4, r.year, r.month, r.day) for r in rows} == {("d", 2024, 1, 5)}
    write(exports, "north/2024-Jan.csv", [line(time="2024-01-07 10:00:00 UTC")])
    extract_exports(spark, exports, lake)
    assert sorted(r.day for r in read_event_lake(spark, lake).collect()) == [5, 7]
