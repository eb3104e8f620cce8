"""Raw JSON files under nested folders load like the line tables, and staged rows survive a round trip."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from encore.plans.file_jobs import star_from_files
from encore.sources import files
from encore.sources import tables as src
from encore.warehouse import Warehouse

PATHS = [
    "$['artist']", "$['auth']", "$['firstName']", "$['gender']", "$['itemInSession']", "$['lastName']", "$['length']",
    "$['level']", "$['location']", "$['method']", "$['page']", "$['registration']", "$['sessionId']", "$['song']",
    "$['status']", "$['ts']", "$['userAgent']", "$['userId']",
]


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_lines_keep_their_numbers_when_tasks_share_a_file(spark):
    root = tempfile.mkdtemp(prefix="blocks-")
    for name, n in (("a", 700), ("b", 1), ("c", 350)):
        _write(root, f"logs/{name}.json", "".join(f"line {i} {'x' * (i % 40)}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000b")
    try:
        got = files.log_file_lines(spark, f"file://{root}/logs/", root=f"file:{root}/logs").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 1051 and all(r.body.split()[1] == str(r.line_no) for r in got)


def test_a_bad_record_stops_the_refresh_before_the_star(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    # Made-up files; the second log line has no closing brace.
    play = '{"auth":"Logged In","userId":"7","ts":1000,"page":"NextSong","artist":"Alpha","song":"One","firstName":"A","lastName":"B","gender":"F","level":"paid","sessionId":4}\n'
    song = json.dumps({"num_songs": 1, "song_id": "SO1", "artist_id": "AR1", "artist_name": "Alpha", "title": "One", "duration": 1.5})
    _write(root, "song_data/A/B/TRA.json", song)
    _write(root, "paths.json", json.dumps({"jsonpaths": PATHS}))
    _write(root, "good/2018/11/a.json", play * 2)
    _write(root, "bad/2018/11/a.json", play + play.replace("}", ""))
    wh = Warehouse.fresh(spark)
    for _ in range(2):  # a second run doubles nothing
        plays = star_from_files(spark, f"{root}/good/", f"{root}/song_data/", f"{root}/paths.json", wh)
        assert [(r.song_id, r.user_id, r.session_id) for r in plays.collect()] == [("SO1", 7, 4)] * 2
    with pytest.raises(Exception, match="malformed"):
        star_from_files(spark, f"{root}/bad/", f"{root}/song_data/", f"{root}/paths.json", wh)
    assert [wh.row_count(t) for t in ("songplays", "users", "songs", "artists", "time")] == [0] * 5
    with pytest.raises(ValueError):
        files.jsonpaths_of_file(spark, f"{root}/song_data/A/B/TRA.json")


def test_songs_of_many_files_are_stored_together(spark):
    root = tempfile.mkdtemp(prefix="many-")
    _write(root, "logs/a.json", '{"auth":"Guest","userId":"","ts":4,"page":"Home","level":"free","sessionId":4}\n')
    _write(root, "paths.json", json.dumps({"jsonpaths": PATHS}))
    for i in range(300):
        song = {"num_songs": 1, "song_id": f"SO{i}", "artist_id": "AR1", "artist_name": "Alpha", "title": "One", "duration": 1.5}
        _write(root, f"songs/{i % 7}/{i}.json", json.dumps(song))
    wh = Warehouse.fresh(spark)
    star_from_files(spark, f"{root}/logs/", f"{root}/songs/", f"{root}/paths.json", wh)
    assert wh.row_count("songs_staging") == 300
    assert len(wh.table("songs_staging").inputFiles()) == 1
