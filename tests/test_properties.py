"""Properties that hold for any snapshot table, on small generated ones.

The generated rows are made up for the tests: a few accounts, links, crawl
times (some written with '/'), counters that sometimes fall or read 'n/a',
and optional own comments whose reply count may be missing.
"""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.plans import drilldown, growth, summaries
from crawlpulse.sources.snapshots import RAW_COLUMNS, RAW_SCHEMA, clean_snapshots

CFG = ReportConfig(as_of=dt.date(2020, 8, 3))
USERS = ["xAAA1", "BBB_fan", "CCC"]
LINKS = ["p1", "p2", "p3"]
CREATED = ["2020-07-30 06:00:00", "2020-08-01 12:30:00", "2020-07-10 23:00:00"]

counter = st.one_of(st.integers(0, 60).map(str), st.sampled_from(["n/a", "7.9", None]))
crawl = st.builds(
    lambda day, hour, minute, slash: f"2020{'/' if slash else '-'}08{'/' if slash else '-'}0{day} {hour:02d}:{minute:02d}:00",
    st.integers(1, 3),
    st.integers(0, 23),
    st.sampled_from([0, 10, 30]),
    st.booleans(),
)
comment = st.one_of(
    st.just((None, None, None, None, None)),
    st.tuples(
        st.sampled_from(["1", "2"]),
        st.sampled_from(["9", "10", "11"]),
        st.sampled_from(["2020-07-31 10:00", "2020-08-02 08:15"]),
        st.integers(0, 40).map(str),
        st.one_of(st.integers(0, 5).map(str), st.none()),
    ),
)
row = st.builds(
    lambda u, t, i, l, c, f, com: (USERS[u], t, CREATED[i], LINKS[i], l, c, f, *com),
    st.integers(0, 2),
    crawl,
    st.integers(0, 2),
    counter,
    counter,
    counter,
    comment,
)
tables = st.lists(row, min_size=1, max_size=25)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def snaps_of(spark, rows):
    assert len(RAW_COLUMNS) == len(rows[0])
    return clean_snapshots(spark.createDataFrame(rows, RAW_SCHEMA))


@SETTINGS
@given(tables, st.randoms(use_true_random=False))
def test_order_and_repeats_change_nothing(spark, rows, rnd: random.Random):
    shuffled = list(rows) * 2
    rnd.shuffle(shuffled)
    a, b = snaps_of(spark, rows), snaps_of(spark, shuffled)
    for query in (
        lambda s: summaries.available_score(s, CFG),
        lambda s: summaries.daily_engagement_breakdown(s, CFG),
        lambda s: summaries.hourly_engagement(s, CFG),
        lambda s: drilldown.post_rate(s, CFG),
        lambda s: drilldown.comment_rate(s, CFG, 1),
    ):
        assert sorted_rows(query(a)) == sorted_rows(query(b))


@SETTINGS
@given(tables)
def test_growth_laws(spark, rows):
    snaps = snaps_of(spark, rows)
    deltas = growth.post_counter_deltas(snaps).groupBy("user", "link").agg(
        *[F.sum(m).alias(m) for m in ("like", "comment", "forward")]
    )
    summary = {(r["user"], r["link"]): r for r in growth.post_growth_summary(snaps).collect()}
    for r in deltas.collect():
        s = summary[(r["user"], r["link"])]
        assert (r["like"], r["comment"], r["forward"]) == (s["like_growth"], s["comment_growth"], s["forward_growth"])
    for r in growth.post_growth_summary(snaps).collect():
        if r["crawls"] == 1:
            assert (r["like_growth"], r["comment_growth"], r["forward_growth"]) == (0, 0, 0)
    c_deltas = growth.comment_counter_deltas(snaps).groupBy("user", "child_comment_comment_id").agg(
        F.sum("child_comment_like").alias("like"), F.sum("child_comment_reply").alias("reply")
    )
    c_summary = {(r[0], r[1]): r for r in growth.comment_growth_summary(snaps).collect()}
    for r in c_deltas.collect():
        s = c_summary[(r["user"], r["child_comment_comment_id"])]
        assert (r["like"], r["reply"]) == (s["like_growth"], s["reply_growth"])


@SETTINGS
@given(tables)
def test_breakdown_adds_up_and_labels_have_no_gaps(spark, rows):
    snaps = snaps_of(spark, rows)
    for r in summaries.daily_engagement_breakdown(snaps, CFG).collect():
        parts = r["like"] + r["comment"] + r["forward"] + r["child_comment_like"] + r["child_comment_reply"]
        assert r["score"] == parts
    for view in (drilldown.comment_labels(snaps, CFG), drilldown.comment_rate(snaps, CFG, 1)):
        per_post = {}
        for r in view.select("user", "post_time", "comment").distinct().collect():
            per_post.setdefault((r["user"], r["post_time"]), set()).add(r["comment"])
        for labels in per_post.values():
            assert labels == {f"comment{i}" for i in range(1, len(labels) + 1)}
