"""Histories of accounts, posts, tags and threads against plain Python, on small tables with odd rows too."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
from collections import Counter, defaultdict

import pytest

import brute
from postlake.operators import histories
from postlake.plans import batch


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def current_posts(folder, table):
    """(record, user, ms, id, day) of each post's last delivered version."""
    last: dict = {}
    for r in sorted(brute.read_table(folder, table), key=lambda r: (r["file_path"].encode(), r["line_no"])):
        rec = brute.parse(r["value"])
        if brute.is_complete(rec) and (pid := brute.as_long(brute.get(rec, "id"))) is not None:
            ts = rec["timestamp_ms"]
            last[pid] = rec, brute.as_long(rec["user"]["id"]), brute.millis(ts), pid, brute.day_of(ts)
    return list(last.values())


def value(rec, path, kind=brute.as_long):
    found = brute.get(rec, path)
    return None if found is brute.MISSING else kind(found)


def in_time(posts):
    return sorted(posts, key=lambda p: (p[2], p[3]))


def same(df, want):
    assert sorted(repr(tuple(r)) for r in df.collect()) == sorted(map(repr, want))
    assert want


def by_user(posts, keep=lambda p: True):
    users = defaultdict(list)
    for p in in_time(p for p in posts if p[1] is not None and p[2] is not None and keep(p)):
        users[p[1]].append(p)
    return users


def test_profile_history(spark, folder):
    want = []
    for user, posts in by_user(current_posts(folder, "track_lines")).items():
        profile = lambda p: tuple(value(p[0], f"user.{c}", brute.as_str) for c in histories.PROFILE)
        runs = [(k, list(g)) for k, g in itertools.groupby(posts, profile)]
        begins = [g[0][2] for _, g in runs] + [None]
        want += [(user, i + 1, *k, begins[i], begins[i + 1], len(g)) for i, (k, g) in enumerate(runs)]
    same(batch.user_profile_history(spark, folder), want)


def test_profile_that_returns_is_a_new_version(spark):
    hour = histories.HOUR_MS
    rows = [(1, t, i, n, None, None) for i, (t, n) in enumerate([(5, "a"), (6, "a"), (7, None), (hour, None), (2 * hour, "a"), (9 * hour, "a")])]
    posts = spark.createDataFrame(rows, "usr_id long, ts_ms long, post_id long, name string, screen_name string, location string")
    got = histories.profile_history(posts).orderBy("version").select("version", "name", "valid_from", "valid_to", "posts").collect()
    assert [tuple(r) for r in got] == [(1, "a", 5, 7, 2), (2, None, 7, 2 * hour, 2), (3, "a", 2 * hour, None, 2)]


def test_follower_growth(spark, folder):
    want = []
    followers = lambda p: value(p[0], "user.followers_count")
    for user, posts in by_user(current_posts(folder, "track_lines"), lambda p: followers(p) is not None).items():
        days = defaultdict(list)
        for p in posts:
            days[p[4]].append(p)
        day, before = min(days), None
        while day <= max(days):
            now = followers(days[day][-1]) if day in days else before
            want.append((user, day, len(days.get(day, [])), now, None if before is None else now - before))
            day, before = day + dt.timedelta(days=1), now
    same(batch.follower_growth_per_day(spark, folder), want)


def test_repost_cascades(spark, folder):
    reposts = defaultdict(list)
    for p in in_time(p for p in current_posts(folder, "feed_lines") if p[2] is not None):
        if (original := value(p[0], "retweeted_status.id")) is not None:
            reposts[original].append(p)
    want = []
    for original, posts in reposts.items():
        authors = [a for p in posts if (a := value(p[0], "retweeted_status.user.id")) is not None]
        first, half = posts[0][2], posts[math.ceil(len(posts) / 2) - 1][2]
        users = {p[1] for p in posts} - {None}
        want.append((original, authors[-1] if authors else None, len(posts), len(users), first, half - first, posts[-1][2] - first))
    same(batch.repost_cascades(spark, folder), want)


def test_half_of_many_reposts_is_exact(spark):
    times = [1, 1, 2, 60_001, 60_002, 60_002, 60_003, 120_000, 900_000, 900_000, 900_001]
    for n in range(1, len(times) + 1):
        posts = spark.createDataFrame([(i, i % 2, t, 7, None) for i, t in enumerate(times[:n])], "post_id long, usr_id long, ts_ms long, original_id long, author_id long")
        assert histories.repost_cascades(posts).first()["half_after_ms"] == times[math.ceil(n / 2) - 1] - 1


def test_closest_contacts(spark, folder):
    sent = Counter()
    for rec, user, _, _, _ in current_posts(folder, "feed_lines"):
        mentions = value(rec, "entities.user_mentions", lambda m: m if isinstance(m, list) else None) or []
        to = {value(rec, "retweeted_status.user.id"), value(rec, "in_reply_to_user_id"), *(value(m, "id") for m in mentions)}
        sent.update((user, c) for c in to - {None, user} if user is not None)
    pairs = set(sent) | {(b, a) for a, b in sent}
    want = []
    for user, group in itertools.groupby(sorted(pairs), lambda p: p[0]):
        closest = sorted((-sent[p] - sent[p[::-1]], p[1]) for p in group)[:10]
        want += [(user, i + 1, c, sent[user, c], sent[c, user]) for i, (_, c) in enumerate(closest)]
    same(batch.closest_contacts_per_user(spark, folder), want)


def test_hashtag_pairs(spark, folder):
    pairs = Counter()
    for rec, _, _, _, day in current_posts(folder, "track_lines"):
        tags = value(rec, "entities.hashtags", lambda t: t if isinstance(t, list) else None) or []
        texts = {t["text"].lower() for t in tags if isinstance(t, dict) and isinstance(t.get("text"), str)}
        pairs.update((day, *p) for p in itertools.combinations(sorted(texts, key=str.encode), 2))
    same(batch.hashtag_cooccurrence_per_day(spark, folder), [(*k, n) for k, n in pairs.items()])


def test_reply_depths(spark, folder):
    posts = {p[3]: (value(p[0], "in_reply_to_status_id"), p[4]) for p in current_posts(folder, "track_lines")}
    threads = defaultdict(list)
    for pid in posts:
        chain = [pid]
        while (up := posts[chain[-1]][0]) in posts and up not in chain:
            chain.append(up)
        if up not in chain:
            threads[chain[-1]].append(len(chain) - 1)
    want = defaultdict(lambda: [0, 0, 0])
    for root, depths in threads.items():
        row = want[posts[root][1], max(depths)]
        row[0], row[1], row[2] = row[0] + 1, row[1] + len(depths), row[2] + (posts[root][0] is not None)
    same(batch.reply_depth_report(spark, folder), [(*k, *v) for k, v in want.items()])
