import tempfile
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tablesync.functions.versions import format_watermark
from tablesync.operators.incremental import latest_per_key
from tablesync.plans import jobs
from tablesync.sources.state import SyncState
from tablesync.streaming.feed_sync import FeedTarget, run_feed

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType()),
                       T.StructField("ver", T.LongType())])
NAME = "[replica].[dbo].[t]"


def target(spark, root, **options):
    spec = jobs.TableSpec(target=NAME, source_name="[s].[d].[dbo].[t]", source=None, target_schema=SCHEMA,
                          target_root=f"{root}/data", keys=("k",), version="ver", applied="ver")
    return FeedTarget(spec, SyncState(spark, f"{root}/state"), **options)


def land(spark, scratch, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")


def published(t):
    return sorted(tuple(r) for r in t.published().collect())


def control(t):
    return SyncState(t.state.spark, t.state.folder).current_row(NAME)


def test_late_rows_and_replays_never_win_and_restart_resumes(spark, scratch):
    landing, cp = f"{scratch}/landing", f"{scratch}/cp"
    t = target(spark, scratch)
    land(spark, scratch, [(1, "a", 1), (1, "c", 3), (2, "x", 1)])
    assert run_feed(spark, landing, SCHEMA, t, cp)
    # A late lower version and an exact replay arrive after the stop.
    land(spark, scratch, [(1, "b", 2), (1, "c", 3), (3, "n", 1)])
    t = target(spark, scratch)
    assert run_feed(spark, landing, SCHEMA, t, cp)
    assert run_feed(spark, landing, SCHEMA, t, cp) == []
    assert published(t) == [(1, "c", 3), (2, "x", 1), (3, "n", 1)]


def test_replayed_batch_changes_nothing(spark, scratch):
    t = target(spark, scratch)

    def apply(rows, epoch):
        t.collect_batch(t.newest(spark.createDataFrame(rows, SCHEMA)), epoch)
        t.merge()

    apply([(1, "a", 5), (2, "b", 1)], 0)
    first, written = published(t), control(t)["location"]
    apply([(1, "old", 4)], 1)
    apply([(1, "a", 5), (2, "b", 1)], 0)
    assert control(t)["location"] == written and published(t) == first
    assert control(t)["feed_watermark"] == format_watermark(5) and control(t)["watermark"] is None


def test_the_replica_is_written_once_per_interval(spark, scratch):
    for n in range(5):
        land(spark, scratch, [(k, f"v{n}", 10 * n + k) for k in range(3)])
    for size, writes in ((None, 1), (2, 3)):
        t = target(spark, f"{scratch}/{size}", batches_per_merge=size)
        batches = run_feed(spark, f"{scratch}/landing", SCHEMA, t, f"{scratch}/{size}/cp", max_files_per_trigger=1)
        assert len(batches) == 5 and published(t) == [(k, "v4", 40 + k) for k in range(3)]
        merges = t.state.log_table().where("operation = 'Merge'").count()
        assert merges == writes and not control(t)["staged"]


def test_saved_changes_survive_a_break_before_the_merge(spark, scratch, monkeypatch):
    t = target(spark, scratch)
    land(spark, scratch, [(1, "a", 1), (2, "b", 2)])
    monkeypatch.setattr(FeedTarget, "merge", lambda self: None)
    run_feed(spark, f"{scratch}/landing", SCHEMA, t, f"{scratch}/cp")
    monkeypatch.undo()
    assert published(t) == []
    t = target(spark, scratch)
    assert run_feed(spark, f"{scratch}/landing", SCHEMA, t, f"{scratch}/cp") == []
    assert published(t) == [(1, "a", 1), (2, "b", 2)]


def test_deletes_after_the_feed(spark, scratch):
    t = target(spark, scratch)
    land(spark, scratch, [(1, "a", 4), (2, "b", 9)])
    run_feed(spark, f"{scratch}/landing", SCHEMA, t, f"{scratch}/cp")
    jobs.remove_deleted(replace(t.spec, source=spark.createDataFrame([(2,)], "k bigint")), SyncState(spark, t.state.folder))
    assert published(t) == [(2, "b", 9)]
    land(spark, scratch, [(3, "c", 1)])
    run_feed(spark, f"{scratch}/landing", SCHEMA, t, f"{scratch}/cp")
    assert published(t) == [(2, "b", 9), (3, "c", 1)]


feed_rows = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 9)), min_size=1, max_size=25)


@settings(max_examples=3, deadline=None)
@given(feed_rows, st.integers(1, 3))
def test_stream_in_groups_equals_batch_latest(spark, rows, groups):
    # Equal (key, version) pairs carry equal payloads, as in a real feed.
    rows = [(k, f"v{k}-{v}", v) for k, v in rows]
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = target(spark, scratch)
    size = -(-len(rows) // groups)
    for i in range(0, len(rows), size):
        land(spark, scratch, rows[i:i + size])
        run_feed(spark, f"{scratch}/landing", SCHEMA, t, f"{scratch}/cp")
    want = sorted(tuple(r) for r in latest_per_key(spark.createDataFrame(rows, SCHEMA), ["k"], "ver").collect())
    assert published(t) == want


class Both:
    """One replica that a feed and syncs keep current; each step starts from saved state."""

    def __init__(self, spark, scratch, applied):
        self.spark, self.scratch, self.applied = spark, scratch, applied
        self.schema = T.StructType([f for f in SCHEMA.fields if f.name != "ver"])

    def spec(self, source):
        return jobs.TableSpec(target=NAME, source_name="[s].[d].[dbo].[t]", source=source, target_schema=self.schema,
                              target_root=f"{self.scratch}/data", keys=("k",), version="ver", not_writable=("ver",),
                              applied=self.applied)

    def sync(self, rows, **options):
        source = self.spark.createDataFrame(rows, SCHEMA)
        result = jobs.sync_table(self.spec(source), SyncState(self.spark, f"{self.scratch}/state"), **options)
        assert result.is_ok, result.message
        return self.rows()

    def feed(self, rows):
        land(self.spark, self.scratch, rows)
        t = FeedTarget(self.spec(None), SyncState(self.spark, f"{self.scratch}/state"))
        run_feed(self.spark, f"{self.scratch}/landing", SCHEMA, t, f"{self.scratch}/cp")
        return self.rows()

    def rows(self):
        location = SyncState(self.spark, f"{self.scratch}/state").current_row(NAME)["location"]
        return sorted(tuple(r) for r in self.spark.read.schema(self.schema).parquet(location).collect())


def test_a_late_feed_row_is_not_lost_after_a_sync(spark, scratch):
    for applied in (None, "applied"):
        both = Both(spark, f"{scratch}/{applied}", applied)
        both.sync([(1, "old 1", 1), (2, "old 2", 2), (3, "old 3", 3)])
        assert both.feed([(1, "new 1", 10)]) == [(1, "new 1"), (2, "old 2"), (3, "old 3")]
        now = [(1, "new 1", 10), (2, "new 2", 9), (3, "new 3", 11)]
        assert both.sync(now) == [(1, "new 1"), (2, "new 2"), (3, "new 3")]
        assert both.feed([(2, "new 2", 9)]) == both.sync(now) == [(1, "new 1"), (2, "new 2"), (3, "new 3")]


def test_rows_merged_by_a_sync_between_batches_stay(spark, scratch):
    both = Both(spark, scratch, "applied")
    both.sync([(1, "a", 1)])
    both.feed([(2, "b", 2)])
    both.sync([(1, "a", 1), (2, "b", 2), (3, "c", 3)])
    assert both.feed([(2, "late", 1), (4, "d", 4)]) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    row = SyncState(spark, f"{scratch}/state").current_row(NAME)
    assert (row["watermark"], row["feed_watermark"]) == (format_watermark(3), format_watermark(4))


def test_a_sync_never_puts_an_older_version_in_place(spark, scratch):
    both = Both(spark, scratch, "applied")
    both.sync([(1, "a", 1), (2, "b", 2)])
    both.feed([(1, "feed", 9), (2, "feed", 5)])
    # This source lags behind the feed for row 1; of equal versions, the source's own row counts.
    assert both.sync([(1, "lagging", 7), (2, "source", 5)]) == [(1, "feed"), (2, "source")]
    assert both.sync([(2, "source", 5)], deletes=True) == [(2, "source")]
