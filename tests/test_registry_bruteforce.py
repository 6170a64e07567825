"""Registry queries against a plain-Python reading of the same feeds (stdlib XML parser)."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from driftcast.plans import registry

MONTHS = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), 1)}
MARKER = " added to the index"


def _time(raw):
    if raw is None:
        return None
    s = re.sub(r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun),\s*", "", raw.strip())
    try:
        m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) (GMT|UT|Z|[+-]\d{4})", s)
        if m and m.group(2) in MONTHS:
            t = dt.datetime(int(m.group(3)), MONTHS[m.group(2)], int(m.group(1)), *map(int, m.group(4, 5, 6)))
            z = m.group(7)
            off = 0 if z in ("GMT", "UT", "Z") else (1 if z[0] == "+" else -1) * (int(z[1:3]) * 60 + int(z[3:5]))
            return t - dt.timedelta(minutes=off)
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})", s)
        if m:
            t = dt.datetime(*map(int, m.groups()[:6]))
            z = m.group(7)
            off = 0 if z == "Z" else (1 if z[0] == "+" else -1) * (int(z[1:3]) * 60 + int(z[4:6]))
            return t - dt.timedelta(minutes=off)
    except ValueError:
        return None
    return None


def python_entries(folder):
    feeds = pd.read_parquet(os.path.join(folder, "feed_pulls.parquet"))
    rows = []
    for f in feeds.itertuples():
        if f.xml is None:
            continue
        try:
            root = ET.fromstring(f.xml)
        except ET.ParseError:
            continue
        channel = root.find("channel")
        if root.tag != "rss" or channel is None:
            continue
        for pos, item in enumerate(channel.findall("item")):
            title, pub = item.find("title"), item.find("pubDate")
            name = None if title is None else (title.text or "").replace(MARKER, "")
            rows.append((f.feed_id, f.series_id, f.fetched_at.to_pydatetime(), pos, name,
                         _time(None if pub is None else (pub.text or ""))))
    return rows


def python_merge(folder):
    stored = pd.read_parquet(os.path.join(folder, "registry_entries.parquet")).sort_values("entry_id")
    merged = {}
    for r in stored.itertuples():
        key = (r.series_id, r.name)
        if key not in merged:
            merged[key] = (None if pd.isna(r.published) else r.published.to_pydatetime(), "stored")
    for e in sorted(python_entries(folder), key=lambda e: (e[2], e[0], e[3])):
        key = (e[1], e[4])
        if key not in merged:
            merged[key] = (e[5], "feed")
    return merged


@pytest.fixture(scope="module")
def merged(medium):
    return python_merge(medium)


def test_feed_entries_match_stdlib_parser(spark, medium):
    got = {(r.feed_id, r.position): (r.name, r.published) for r in registry.extract_feed_entries(spark, medium).collect()}
    expected = {(e[0], e[3]): (e[4], e[5]) for e in python_entries(medium)}
    assert got == expected


def test_merge_first_seen(spark, medium, merged):
    got = {(r.series_id, r.name): (r.published, r.source) for r in registry.merge_first_seen(spark, medium).collect()}
    assert got == merged


def test_row_ordinal(spark, medium, merged):
    got = {(r.series_id, r.name): r.ordinal for r in registry.row_ordinal(spark, medium).collect()}
    expected = {}
    for s in {k[0] for k in merged}:
        keys = [k for k in merged if k[0] == s]
        keys.sort(key=lambda k: (merged[k][0] is None, -(merged[k][0].timestamp()) if merged[k][0] else 0,
                                 k[1] is None, k[1] or ""))
        expected.update({k: i for i, k in enumerate(keys)})
    assert got == expected


def test_ingest_counts_law(spark, medium):
    rows = registry.ingest_counts(spark, medium).collect()
    stored = pd.read_parquet(os.path.join(medium, "registry_entries.parquet"))
    distinct_stored = stored.assign(n=stored.name.fillna("\0null")).groupby("series_id").n.nunique()
    for r in rows:
        assert r.merged - r.added == distinct_stored.get(r.series_id, 0)


def test_registry_daily_growth(spark, medium, merged):
    counts = {}
    for (s, _), (published, _) in merged.items():
        if published is not None:
            counts[(s, published.date())] = counts.get((s, published.date()), 0) + 1
    got = {(r.series_id, r.day): (r.new_entries, r.cumulative) for r in registry.registry_daily_growth(spark, medium).collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    for (s, d), (_, cum) in got.items():
        assert cum == sum(n for (s2, d2), n in counts.items() if s2 == s and d2 <= d)


def test_stamp_rows_order(spark, medium, merged):
    rows = registry.stamp_rows(spark, medium, dt.datetime(2017, 7, 1)).collect()
    last = int(pd.read_parquet(os.path.join(medium, "registry_entries.parquet")).entry_id.max())
    fresh = sorted(((k, v[0]) for k, v in merged.items() if v[1] == "feed"),
                   key=lambda kv: (kv[1] is None, kv[1] or dt.datetime.min, kv[0][0], kv[0][1] is not None, kv[0][1] or ""))
    expected = {k: last + 1 + i for i, (k, _) in enumerate(fresh)}
    assert {(r.series_id, r.name): r.entry_id for r in rows} == expected


def test_approx_distinct_names_within_bounds(spark, medium):
    stored = pd.read_parquet(os.path.join(medium, "registry_entries.parquet"))
    names = {}
    for r in stored.itertuples():
        if r.name is not None:
            names.setdefault(r.series_id, set()).add(r.name)
    for e in python_entries(medium):
        if e[4] is not None:
            names.setdefault(e[1], set()).add(e[4])
    got = {r.series_id: r.est_names for r in registry.approx_distinct_names(spark, medium).collect()}
    assert set(got) == set(names)
    for s, exact in ((s, len(v)) for s, v in names.items()):
        if exact <= 100:
            assert got[s] == exact
        else:
            assert abs(got[s] - exact) <= 0.05 * exact


def test_approx_quantiles_within_bounds(spark, medium):
    from driftcast.plans import fleet, forecast
    got = {r.series_id: r for r in fleet.approx_change_quantiles(spark, medium).collect()}
    changes = {}
    for r in forecast.daily_change(spark, medium).collect():
        changes.setdefault(r.series_id, []).append(r.change)
    for s, vals in changes.items():
        n = len(vals)
        assert got[s].n == n
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90)):
            assert v in vals
            r = sum(x <= v for x in vals)
            below = sum(x < v for x in vals)
            assert q * n - 0.01 * n - 1 <= r and below <= q * n + 0.01 * n + 1e-9, (s, q)
    assert not math.isnan(sum(g.p50 for g in got.values()))


def test_registry_vs_count(spark, medium, merged):
    polls = pd.read_parquet(os.path.join(medium, "count_polls.parquet"))
    polls = polls[polls.ts.notna()].sort_values(["series_id", "ts", "value", "poll_id"], na_position="first")
    last = polls.groupby("series_id").tail(1).set_index("series_id").value
    sizes = {}
    for (s, _) in merged:
        sizes[s] = sizes.get(s, 0) + 1
    for r in registry.registry_vs_count(spark, medium).collect():
        lv = last.get(r.series_id)
        lv = None if lv is None or pd.isna(lv) else int(lv)
        assert r.last_value == lv
        assert r.registry_size == sizes.get(r.series_id, 0)
        assert r.gap == (None if lv is None else lv - sizes.get(r.series_id, 0))
