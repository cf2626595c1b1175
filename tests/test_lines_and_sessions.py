"""Line parsing, quarantine reasons and gap sessions checked against plain Python versions."""

from __future__ import annotations

import calendar
import os
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickstar.operators import lines, sessions
from clickstar.schemas import EVENT_COLUMNS

HEADER = ",".join(EVENT_COLUMNS)


def split_fields(line: str) -> list[str]:
    """Comma-separated fields; a double quote opens a quoted field only as its first character."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, text = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    text.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    text.append(line[j])
                    j += 1
            if j < n:
                fields.append(("q", "".join(text)))
                k = line.find(",", j + 1)
                i = n if k < 0 else k
            else:
                k = line.find(",", i)
                fields.append(("u", line[i:] if k < 0 else line[i:k]))
                i = n if k < 0 else k
        else:
            k = line.find(",", i)
            fields.append(("u", line[i:] if k < 0 else line[i:k]))
            i = n if k < 0 else k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(("u", ""))
            break
    return [text if kind == "q" else text for kind, text in fields]


def parse_time(text):
    if text is None:
        return None
    t = text.strip()
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", "%Y-%m-%d %H:%M:%S UTC"),
                         (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z", "%Y-%m-%dT%H:%M:%SZ")):
        if re.fullmatch(pattern, t):
            try:
                return datetime.strptime(t, fmt).replace(tzinfo=timezone.utc)
            except ValueError:
                return None
    return None


def parse_price(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t) else None


def brute_parse(rows):
    out = {}
    for file_name, line_no, line in rows:
        line = line[:-1] if line.endswith("\r") else line
        if line == "" or line == HEADER:
            continue
        fields = split_fields(line)
        values = [(fields[i] if i < len(fields) else None) for i in range(9)]
        values = [None if v == "" else v for v in values]
        values[0] = parse_time(values[0])
        values[6] = parse_price(values[6])
        out[(file_name, line_no)] = (values, len(fields))
    return out


def brute_reasons(file_name, values, n_fields):
    t, price = values[0], values[6]
    m = re.search(r"(\d{4})-([A-Za-z]{3})\.csv$", file_name)
    year, month = int(m.group(1)), list(calendar.month_abbr).index(m.group(2))
    reasons = []
    if n_fields != 9:
        reasons.append("field_count")
    if t is None:
        reasons.append("bad_time")
    if price is None or price != price:
        reasons.append("bad_price")
    if any(values[i] is None for i in (2, 3, 4, 5, 7, 8)):
        reasons.append("missing_field")
    if t is not None and (t.year, t.month) != (year, month):
        reasons.append("wrong_month")
    return reasons


# Made-up lines for the test: quoting, doubled quotes, spaces, wrong field
# counts, bad times and prices, a carriage return, a header and blanks.
ODD_LINES = [
    ("west/2024-Jan.csv", 1, HEADER),
    ("west/2024-Jan.csv", 2, '2024-01-02 03:04:05 UTC,view,1,2,a.b,"acme, ""the"" one",1.50,u,s'),
    ("west/2024-Jan.csv", 3, "2024-01-02T03:04:05Z , cart , 1 , 2 , a..b , x , 1e3 , u , s\r"),
    ("west/2024-Jan.csv", 4, ""),
    ("west/2024-Jan.csv", 5, "2024-02-30 00:00:00 UTC,view,1,2,a,b,$19.99,u,s"),
    ("west/2024-Jan.csv", 6, "05/12/2023 13:05,view,1,2,a,b,12,50,u,s,extra"),
    ("west/2024-Jan.csv", 7, "2023-12-31 23:59:59 UTC,,1,2,,b,-3,u"),
    ("west/2024-Jan.csv", 8, '2024-01-01 00:00:00 UTC,view,1,2,a, "q,b",0,u,s'),
    ("west/2024-Jan.csv", 9, HEADER + "\r"),
    ("west/2024-Jan.csv", 10, '2024-01-01 00:00:00 UTC,view,1,2,a,"unclosed,0,u,s'),
]


def check_parse(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = lines.parse_lines(df)
    expected = brute_parse(rows)
    got = {(r.file_name, r.line_no): r for r in lines.check_lines(parsed).collect()}
    assert set(got) == set(expected)
    for key, (values, n_fields) in expected.items():
        r = got[key]
        actual = [r[c] for c in EVENT_COLUMNS]
        if actual[0] is not None:
            actual[0] = actual[0].replace(tzinfo=timezone.utc) if actual[0].tzinfo is None else actual[0]
        assert actual == values, key
        assert r.n_fields == n_fields, key
        assert list(r.reasons) == brute_reasons(key[0], values, n_fields), key


def test_odd_lines(spark):
    check_parse(spark, ODD_LINES)


def test_sample_export_lines(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "event_lines.parquet")).to_pylist()
    check_parse(spark, [(r["file_name"], r["line_no"], r["line"]) for r in table])


def brute_gap_sessions(events, gap=timedelta(minutes=30)):
    by_user = {}
    for user, t, session in events:
        by_user.setdefault(user, []).append((t, session))
    out = set()
    for user, rows in by_user.items():
        rows.sort()
        current = [rows[0]]
        for row in rows[1:]:
            if row[0] - current[-1][0] > gap:
                out.add((user, current[0][0], current[-1][0], len(current), len({s for _, s in current})))
                current = []
            current.append(row)
        out.add((user, current[0][0], current[-1][0], len(current), len({s for _, s in current})))
    return out


def test_gap_sessions_across_slice_borders(spark):
    base = datetime(2024, 1, 1, 0, 50)
    # Made-up activity: a gap of exactly 30 minutes (stays together), one of
    # 30 minutes and a second (splits), equal times, hour borders and a
    # session running over several hours and midnight.
    offsets = {
        "u1": [0, 30 * 60, 60 * 60 + 1, 60 * 60 + 1, 60 * 60 + 600],
        "u2": [i * 1500 for i in range(12)],
        "u3": [0, 7200, 7200, 7201, 9000, 9000 + 1801],
        "u4": [82800 + 3000 + i * 1200 for i in range(6)],
    }
    events = [(u, base + timedelta(seconds=s), f"{u}-{i % 2}") for u, offs in offsets.items()
              for i, s in enumerate(offs)]
    df = spark.createDataFrame(events, "user_id string, event_time timestamp, user_session string")
    got = {(r.user_id, r.session_start, r.session_end, r.events, r.logged_sessions)
           for r in sessions.user_sessions_by_gap(df).collect()}
    assert got == brute_gap_sessions(events)


def test_gap_sessions_on_sample_month(spark, sf001):
    from clickstar.plans import reports
    cleaned = reports.month_clean(spark, sf001).select("user_id", "event_time", "user_session")
    rows = [(r.user_id, r.event_time, r.user_session) for r in cleaned.collect()]
    got = {(r.user_id, r.session_start, r.session_end, r.events, r.logged_sessions)
           for r in sessions.user_sessions_by_gap(cleaned).collect()}
    assert got == brute_gap_sessions(rows)
    assert sessions.user_sessions_by_gap(cleaned).agg(F.sum("events")).first()[0] == len(rows)


def test_quarantine_job_keeps_every_rejected_line(spark, sf001, scratch):
    from clickstar.plans import jobs
    table = pq.read_table(os.path.join(sf001, "event_lines.parquet")).to_pylist()
    parsed = brute_parse([(r["file_name"], r["line_no"], r["line"]) for r in table])
    expected = {key: brute_reasons(key[0], values, n) for key, (values, n) in parsed.items()}
    rejected = {key: reasons for key, reasons in expected.items() if reasons}
    got = {(r.file_name, r.line_no): list(r.reasons)
           for r in jobs.quarantine_event_lines(spark, sf001, run_dir=scratch).collect()}
    assert got == rejected
    accepted = spark.read.parquet(os.path.join(scratch, "lines", "status=accepted"))
    assert accepted.count() == len(parsed) - len(rejected)
