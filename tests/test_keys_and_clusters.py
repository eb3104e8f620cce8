"""Key checks of single appends, and songplays stored for reads by day and by user."""

import datetime as dt

from encore.operators.key_record import KeyRecord
from encore.plans.clustering import ClusteredSongplays, songplays_clustered
from encore.schema import SONGPLAYS
from encore.sql import load
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for

KEYS = "append_date date, table_name string, key string"


def days(n):
    return dt.date(2018, 11, n)


def test_each_append_is_checked_against_the_recorded_keys(spark, scratch_dir):
    record = KeyRecord(spark, f"{scratch_dir}/keys")
    first = spark.createDataFrame(
        [(None, "users", "1"), (days(1), "users", "1"), (days(1), "users", "2"), (days(1), "users", "2"), (days(1), "songs", "1"), (days(1), "users", None)], KEYS
    )
    second = spark.createDataFrame([(days(2), "users", "2"), (days(2), "users", "3"), (days(2), "users", None), (days(2), "songs", "1 ")], KEYS)
    found = lambda rows: sorted((str(r[0]), *r[1:]) for r in record.check(rows).collect())
    assert found(first) == [("2018-11-01", "songs", 1, 0, 1, 0), ("2018-11-01", "users", 4, 1, 1, 1), ("None", "users", 1, 0, 1, 0)]
    after_second = [("2018-11-02", "songs", 1, 0, 1, 0), ("2018-11-02", "users", 3, 1, 1, 1)]
    assert found(second) == after_second
    assert found(second) == after_second  # an append that runs again
    assert record.read().count() == record.read().select("table_name", "key").distinct().count() == 5
    assert found(second.where("false")) == []


def facts(spark, rows):
    """Rows (day, user) as facts without ids."""
    made = [(dt.datetime(2018, 11, d, 23, 59), u, "free", None, None, 1, None, None) for d, u in rows]
    return spark.createDataFrame(made, SONGPLAYS.struct[1:])


def test_reads_by_day_and_user_skip_most_blocks_whatever_is_frequent(spark, scratch_dir):
    rows = [(1 + i * 7 % 28, i % 97) for i in range(3000)] + [(13, 50)] * 1500 + [(1 + i % 28, 50) for i in range(1500)] + [(2, -1)] * 3
    stored = ClusteredSongplays(spark, f"{scratch_dir}/clustered")
    stored.write(facts(spark, rows))
    assert stored.rows().count() == len(rows)
    reads = stored.rows_read().collect()
    assert len(reads) == 28 + 98
    for r in reads:
        matching = sum(str(user if r.read_by == "user" else days(day)) == r.value for day, user in rows)
        assert r.matching_rows == matching <= r.rows_read
    for kind in ("day", "user"):
        extra = [r.rows_read - r.matching_rows for r in reads if r.read_by == kind]
        assert sum(extra) / len(extra) <= len(rows) / 8
    assert stored.of_day(days(13)).count() == sum(day == 13 for day, _ in rows)
    assert stored.of_user(50).count() == sum(user == 50 for _, user in rows)
    assert stored.of_user(51).where("user_id != 51").count() == stored.of_user(1000).count() == 0
    plan = stored.of_user(51)._jdf.queryExecution().executedPlan().toString()
    assert "concat_ws" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]  # folders of other blocks are skipped


def test_no_rows_give_no_blocks(spark, scratch_dir):
    stored = ClusteredSongplays(spark, f"{scratch_dir}/no_rows")
    stored.write(facts(spark, []))
    assert stored.rows_read().count() == stored.of_day(days(1)).count() == 0


def test_rows_of_every_day_and_user_equal_the_sql(spark):
    base = data_dir("sf0.001")
    assert_same(songplays_clustered(spark, base), duck_for(base), load("plans/rows_per_day_and_user.sql"), drop=("rows_read",))
