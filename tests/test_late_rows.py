"""Days published from a stream of file versions, against a plain recount; all log lines are made up."""

import datetime as dt
import json
import random
import tempfile
from collections import defaultdict

import pytest
from encore.streaming.replay import DELIVERIES, stream_late_rows
from tests.test_file_sources import PATHS

START = dt.datetime(2018, 11, 1, tzinfo=dt.timezone.utc)


def made_deliveries():
    pick = random.Random(6)
    rows = []
    for file in range(6):
        for _ in range(pick.randint(1, 3)):
            at = START + dt.timedelta(hours=24 * file + pick.choice([12, 24, 47, 48, 49, 200]), minutes=pick.randint(0, 5))
            for line in range(pick.choice([0, 3, 9])):
                ts = START + dt.timedelta(days=file - pick.choice([0, 0, 0, 1]), seconds=line)
                body = {"auth": "Guest", "ts": int(ts.timestamp() * 1000), "page": pick.choice(["NextSong", "Home"])}
                rows.append((f"f{file}", at, line + 1, json.dumps(body if pick.random() < 0.9 else {"auth": "Guest"})))
            rows.append((f"f{file}", at, 99, " "))  # even a version without records replaces the one before it
    return rows


def recount(rows):
    versions = defaultdict(set)
    for file, at, *_ in rows:
        versions[file].add(at)
    found = {}
    for day in (START + dt.timedelta(days=d) for d in range(-2, 9)):
        counts = []
        for until in (day + dt.timedelta(days=2), None):
            current = {f: max((a for a in all_of if until is None or a < until), default=None) for f, all_of in versions.items()}
            events = [json.loads(b) for f, at, _, b in rows if at == current[f] and b.strip()]
            events = [e for e in events if "ts" in e and dt.datetime.fromtimestamp(e["ts"] / 1000, dt.timezone.utc).date() == day.date()]
            counts += [len(events), sum(e["page"] == "NextSong" for e in events)]
        if any(counts):
            found[day.date()] = tuple(counts)
    return found


@pytest.mark.parametrize("stops, max_files", [(1, 50), (4, 2)])
def test_published_days_equal_a_recount_with_any_stops(spark, stops, max_files):
    root, rows = tempfile.mkdtemp(prefix="late-"), made_deliveries()
    rows.sort(key=lambda r: r[1])
    step = -(-len(rows) // stops)  # a stop can fall inside a version
    for start in range(0, len(rows), step):
        spark.createDataFrame(rows[start : start + step], DELIVERIES).repartition(3).write.mode("append").parquet(f"{root}/landing")
        result = stream_late_rows(spark, f"{root}/landing", PATHS, f"{root}/out", max_files)
    assert {r.event_date: tuple(r)[1:] for r in result.collect()} == recount(rows)
