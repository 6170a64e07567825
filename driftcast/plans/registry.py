"""Registry jobs: read entries from stored feeds, merge them into the first-seen registry, and
report on the registry.

``feed_pulls`` holds stored copies of each series' "newest entries" RSS feed and
``registry_entries`` the stored registry (first sighting of each entry name per series).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftcast.functions.text import feed_time, parse_feed, strip_marker
from driftcast.operators import relational as rel
from driftcast.operators.asof import largest_as_of
from driftcast.operators.sequential import lookback_window
from driftcast.plans.forecast import KEYS, polls, tracked
from driftcast.operators import series as sr
from driftcast.session import new_work_dir, reliable_checkpoint
from driftcast.sources import sinks
from driftcast.sources.tables import read_table

FEED_STATUS_NULL = "null"
FEED_STATUS_NOT_RSS = "not_rss"
FEED_STATUS_OK = "ok"

MOST_BROADCAST_NAMES = 100_000  # rows of a number and a short name


def feeds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_pulls")


def registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "registry_entries")


def feed_items(feed_df: DataFrame) -> DataFrame:
    """One row per item of each usable feed: ``feed_id, series_id, fetched_at, position, title, raw``."""
    ex = feed_df.select("feed_id", "series_id", "fetched_at",
                        F.posexplode(parse_feed(F.col("xml"))).alias("position", "_item"))
    return ex.select("feed_id", "series_id", "fetched_at", F.col("position").cast("int").alias("position"),
                     F.col("_item.title").alias("title"), F.col("_item.pubDate").alias("raw"))


def feed_entries(feed_df: DataFrame) -> DataFrame:
    """Entry rows of stored feeds: ``feed_id, series_id, fetched_at, position, name, published``."""
    items = feed_items(feed_df)
    return items.select("feed_id", "series_id", "fetched_at", "position",
                        strip_marker(F.col("title")).alias("name"), feed_time(F.col("raw")).alias("published"))


def extract_feed_entries(spark: SparkSession, base: str) -> DataFrame:
    """Each stored RSS feed as one row per item with entry name and publication time."""
    return feed_entries(feeds(spark, base))


def strip_title_marker(spark: SparkSession, base: str) -> DataFrame:
    """Feed item titles and the entry names left after removing the marker phrase."""
    return feed_items(feeds(spark, base)).select("feed_id", "position", "title",
                                                 strip_marker(F.col("title")).alias("name"))


def parse_feed_time(spark: SparkSession, base: str) -> DataFrame:
    """Feed items' publication time texts parsed to UTC timestamps."""
    return feed_items(feeds(spark, base)).select("feed_id", "position", "raw",
                                                 feed_time(F.col("raw")).alias("published"))


def feed_verdicts(feed_df: DataFrame) -> DataFrame:
    """Per stored feed: ``status`` (``null``, ``not_rss``, ``ok``), item count and items with
    unreadable dates."""
    items = parse_feed(F.col("xml"))
    status = (F.when(F.col("xml").isNull(), F.lit(FEED_STATUS_NULL))
              .when(items.isNull(), F.lit(FEED_STATUS_NOT_RSS))
              .otherwise(F.lit(FEED_STATUS_OK)))
    bad = F.size(F.filter(items, lambda it: feed_time(it["pubDate"]).isNull()))
    return feed_df.select("feed_id", "series_id", status.alias("status"),
                          F.coalesce(F.size(items), F.lit(0)).cast("int").alias("items"),
                          F.when(items.isNotNull(), bad).otherwise(F.lit(0)).cast("int").alias("bad_dates"))


def run_feed_validation(spark: SparkSession, feed_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Classify feeds; write the unusable ones, with their status, to ``quarantine_path``."""
    verdicts = feed_verdicts(feed_df)
    bad = verdicts.where(F.col("status") != FEED_STATUS_OK).select("feed_id", "series_id", "status")
    sinks.append_table(feed_df.join(bad, ["feed_id", "series_id"], "inner"), quarantine_path)
    return verdicts


def validate_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Validate stored feeds before merging, quarantining the unusable ones."""
    return run_feed_validation(spark, feeds(spark, base), new_work_dir(spark, "feeds") + "/quarantine")


def merged_registry(stored: DataFrame, feed_df: DataFrame) -> DataFrame:
    """The first-seen merge of stored registry rows and feed entries: ``series_id, name, published, source``."""
    return rel.merge_first_seen(stored.select("series_id", "name", "published", "entry_id"),
                                feed_entries(feed_df), KEYS)


def merge_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """Feed entries merged into the stored registry; one row per series and name, first sighting wins."""
    return merged_registry(registry(spark, base), feeds(spark, base))


def dedup_rows(spark: SparkSession, base: str, columns=("series_id", "name"), keep: str = "first") -> DataFrame:
    """Registry rows without repeats on ``columns`` (first, last or none of each group kept)."""
    return rel.dedup_rows(registry(spark, base), list(columns), keep, "entry_id")


def union_all(spark: SparkSession, base: str) -> DataFrame:
    """Stored registry rows and feed entry rows in one list, every duplicate kept, source marked."""
    stored = registry(spark, base).select("series_id", "name", "published", F.lit(0).alias("source_rank"),
                                          F.col("updated").alias("seen_at"))
    fresh = feed_entries(feeds(spark, base)).select("series_id", "name", "published",
                                                    F.lit(1).alias("source_rank"), F.col("fetched_at").alias("seen_at"))
    return rel.union_all(stored, fresh)


def row_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Merged registry entries numbered from 0 per series, newest publication first."""
    order = [F.col("published").desc_nulls_last(), F.col("name").asc_nulls_last()]
    return rel.ordinal_within(merge_first_seen(spark, base).select("series_id", "name", "published"),
                              KEYS, order, "ordinal")


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Registry names stored more than once within a series."""
    return rel.check_unique(registry(spark, base), KEYS, "name", "entry_id")


def first_sightings(feed_df: DataFrame) -> DataFrame:
    """Per series and name in the feeds: the earliest sighting's ``published``
    (``fetched_at``, then ``feed_id``, then ``position``)."""
    first = F.min(F.struct("fetched_at", "feed_id", "position", "published"))
    return (feed_entries(feed_df).groupBy("series_id", "name").agg(first.alias("_f"))
            .select("series_id", "name", F.col("_f.published").alias("published")))


def new_registry_rows(stored: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Feed entries whose name the stored registry does not have yet, one per series and name.

    NULL names are equal. The stored names are first reduced to those in the feeds; while the feeds have
    few names, these are broadcast, and the stored registry is read without being shuffled.
    """
    fresh = reliable_checkpoint(first_sightings(feed_df))
    known = stored.select(F.col("series_id").alias("_s"), F.col("name").alias("_n"))
    names = fresh.select("series_id", "name")
    if names.limit(MOST_BROADCAST_NAMES + 1).count() <= MOST_BROADCAST_NAMES:
        same = (known["_s"] == names["series_id"]) & known["_n"].eqNullSafe(names["name"])
        known = known.join(F.broadcast(names), same, "left_semi")
    known = known.distinct()
    cond = (fresh["series_id"] == known["_s"]) & fresh["name"].eqNullSafe(known["_n"])
    return fresh.join(known, cond, "left_anti").withColumn("source", F.lit("feed"))


def stamp_new_rows(stored: DataFrame, fresh: DataFrame, last_id: int, run_time: dt.datetime,
                   id_col: str = "entry_id") -> DataFrame:
    """Ids ``last_id + 1 ..`` for new rows ordered by (published asc NULL last, series_id, name
    NULL first), and the run time as ``updated``."""
    order = [F.col("published").asc_nulls_last(), F.col("series_id").asc(), F.col("name").asc_nulls_first()]
    stamped = rel.stamp_rows(fresh.select("series_id", "name", "published"), order, last_id,
                             F.lit(run_time), id_col, "updated")
    return stamped.select(id_col, "updated", "series_id", "name", "published")


def stamp_rows(spark: SparkSession, base: str, run_time: dt.datetime | None = None) -> DataFrame:
    """New registry rows with surrogate ids continuing after the stored ids, and a write time."""
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stored = registry(spark, base)
    last = stored.agg(F.max("entry_id")).first()[0] or 0
    return stamp_new_rows(stored, new_registry_rows(stored, feeds(spark, base)), int(last), run_time)


def run_write_registry(spark: SparkSession, stored: DataFrame, feed_df: DataFrame, path: str, mode: str = "replace",
                       run_time: dt.datetime | None = None) -> DataFrame:
    """Write the merged registry to ``path``: replace its contents, or append the merged rows.

    Written rows get fresh ids (unique within the table) and ``run_time`` as ``updated``. The
    new contents are staged before the table is touched, so a failed run leaves it readable.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    last = 0 if mode == "replace" else sinks.max_id(spark, path, "id")
    order = [F.col("series_id").asc(), F.col("name").asc_nulls_first()]
    rows = rel.stamp_rows(merged_registry(stored, feed_df).select("series_id", "name", "published"),
                          order, last, F.lit(run_time), "id", "updated").select(
        "id", "updated", "series_id", "name", "published")
    if mode == "replace":
        sinks.replace_table(spark, rows, path)
    else:
        sinks.append_table(rows, path)
    return spark.read.parquet(path)


def write_registry(spark: SparkSession, base: str) -> DataFrame:
    """Replace a registry table (under the work folder) with the merged registry, read back."""
    path = new_work_dir(spark, "registry") + "/registry"
    return run_write_registry(spark, registry(spark, base), feeds(spark, base), path, "replace")


def scan_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored registry with only the columns the merge needs."""
    return rel.project_rename(registry(spark, base), [("series_id", "series_id"), ("name", "name"),
                                                      ("published", "published")])


def ingest_counts_of(stored: DataFrame, feed_df: DataFrame, tracked_df: DataFrame) -> DataFrame:
    """Per tracked series: feed entries read, registry rows stored, merged rows and added rows.

    Feeds are parsed once: entries and stored rows are counted per series and name in one
    aggregate (NULL names are one name), and the per-series totals follow from it.
    """
    entries = feed_entries(feed_df).select("series_id", "name", F.lit(0).alias("_s"), F.lit(1).alias("_f"))
    rows = stored.select("series_id", "name", F.lit(1).alias("_s"), F.lit(0).alias("_f")).unionByName(entries)
    per_name = rows.groupBy("series_id", "name").agg(F.sum("_s").alias("_stored"), F.sum("_f").alias("_fed"))
    totals = per_name.groupBy(*KEYS).agg(
        F.sum("_fed").alias("fetched"), F.sum("_stored").alias("stored"),
        F.count(F.lit(1)).alias("merged"), F.count_if(F.col("_stored") == 0).alias("added"))
    out = tracked_df.select(*KEYS).join(totals, KEYS, "left")
    return out.select(*KEYS, *[rel.zero_if_null(c) for c in ("fetched", "stored", "merged", "added")])


def ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many feed entries were read, registry rows stored, and rows merged and added, per series."""
    return ingest_counts_of(registry(spark, base), feeds(spark, base), tracked(spark, base))


def registry_daily_growth(spark: SparkSession, base: str) -> DataFrame:
    """Per series and day: registry entries first published that day and the running total."""
    daily = (merge_first_seen(spark, base).where(F.col("published").isNotNull())
             .groupBy(*KEYS, F.to_date("published").alias("day")).agg(F.count(F.lit(1)).alias("new_entries")))
    w = Window.partitionBy(*KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("new_entries").over(w))


def registry_vs_count(spark: SparkSession, base: str) -> DataFrame:
    """Latest observed count beside the number of entries the merged registry knows, per series."""
    last = sr.last_observation(polls(spark, base), KEYS).select(*KEYS, "last_value")
    size = merge_first_seen(spark, base).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("registry_size"))
    out = tracked(spark, base).select(*KEYS).join(last, KEYS, "left").join(size, KEYS, "left")
    reg = F.coalesce(F.col("registry_size"), F.lit(0)).cast("bigint")
    return out.select(*KEYS, "last_value", reg.alias("registry_size"), (F.col("last_value") - reg).alias("gap"))


def approx_distinct_names(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct entry names per series over the registry and all feeds.

    Mergeable HLL sketches (exact while small; names get a prefix, as sketches skip empty text): one sketch per series and source, unioned. The
    sketches could be stored per day and unioned for any period without rescanning the feeds.
    """
    stored = registry(spark, base).select("series_id", "name")
    fresh = feed_entries(feeds(spark, base)).select("series_id", "name")
    sketches = [df.where(F.col("name").isNotNull()).groupBy(*KEYS).agg(F.hll_sketch_agg(F.concat(F.lit("n"), "name"), lg_k).alias("s"))
                for df in (stored, fresh)]
    both = sketches[0].unionByName(sketches[1]).groupBy(*KEYS).agg(F.hll_union_agg("s", True).alias("s"))
    return both.select(*KEYS, F.hll_sketch_estimate("s").cast("double").alias("est_names"))


def entry_copies(feed_df: DataFrame) -> DataFrame:
    """Every appearance of an entry in a stored feed whose items carry a guid: ``series_id, guid,
    fetched_at, pull_id, name, published``.

    The guid's surrounding spaces, tabs and line breaks are no part of it. Items without a guid, name or time
    are left out; of those that then repeat a guid within one feed, the first counts.
    """
    items = F.transform(parse_feed(F.col("xml"), ("title", "pubDate", "guid")), lambda i: F.struct(
        F.regexp_replace(i["guid"], r"^[ \t\r\n]+|[ \t\r\n]+\z", "").alias("guid"), strip_marker(i["title"]).alias("name"),
        feed_time(i["pubDate"]).alias("published")))
    whole = F.filter(items, lambda i: (i["guid"] != "") & i["name"].isNotNull() & i["published"].isNotNull())
    each = (feed_df.select("series_id", "fetched_at", "pull_id", whole.alias("items"))
            .select("*", F.posexplode("items").alias("at", "item")))
    first = F.array_position(F.col("items.guid"), F.col("item.guid")) == F.col("at") + 1
    return each.where(first).select("series_id", "item.guid", "fetched_at", "pull_id", "item.name", "item.published")


def versions_of(copies: DataFrame) -> DataFrame:
    """Runs of consecutive copies with equal name and time, per entry: ``series_id, guid, version, name,
    published, valid_from, valid_to``. The copies of one entry are at most one per stored feed."""
    entry = Window.partitionBy("series_id", "guid")
    order = entry.orderBy("fetched_at", "pull_id", "name", "published")
    content = F.struct("name", "published")
    changed = copies.withColumn("_before", F.lag(content).over(order)).where(~content.eqNullSafe(F.col("_before")))
    return changed.select("series_id", "guid", F.row_number().over(order).cast("int").alias("version"), "name", "published",
                          F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"))


def run_registry_versions(spark: SparkSession, feed_df: DataFrame, path: str) -> DataFrame:
    """Write the version history of all entries in ``feed_df`` to the table at ``path``, replacing it."""
    sinks.replace_table(spark, versions_of(entry_copies(feed_df)), path)
    return spark.read.parquet(path)


def registry_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each feed entry, told apart by its guid: renamed and redated entries stay one entry."""
    return run_registry_versions(spark, read_table(spark, base, "guid_feeds"), new_work_dir(spark, "versions") + "/versions")


def churn_of(versions: DataFrame) -> DataFrame:
    """Per series and month: entries first seen, and entries whose published time moved between copies."""
    order = Window.partitionBy("series_id", "guid").orderBy("version")
    moved = F.coalesce(F.col("published") != F.lag("published").over(order), F.lit(False))
    monthly = (versions.select("series_id", "guid", F.trunc("valid_from", "month").alias("month"),
                               (F.col("version") == 1).alias("first"), moved.alias("moved"))
               .groupBy("series_id", "guid", "month").agg(F.max("first").alias("first"), F.max("moved").alias("moved")))
    return (monthly.groupBy("series_id", "month")
            .agg(F.count_if("first").alias("first_seen"), F.count_if("moved").alias("moved"))
            .where("first_seen > 0 or moved > 0"))


def registry_churn(spark: SparkSession, base: str) -> DataFrame:
    """Entries first seen and entries redated per series and month, to spot feeds that rewrite history."""
    return churn_of(versions_of(entry_copies(read_table(spark, base, "guid_feeds"))))


def missed_between(feed_df: DataFrame, poll_df: DataFrame) -> DataFrame:
    """Per feed that has a previous one: new and kept names, growth of the count between the two, and how many
    entries neither shows.

    A feed lists the newest entries without gaps, so nothing is lost while two feeds overlap. Otherwise the
    growth that the new names do not explain is missing.
    """
    names = F.array_distinct(F.filter(F.transform(parse_feed(F.col("xml")), lambda i: strip_marker(i["title"])), lambda n: n.isNotNull()))
    usable = feed_df.select("feed_id", *KEYS, "fetched_at", names.alias("names")).where(F.size("names") > 0)
    counts = (poll_df.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
              .select(*KEYS, F.col("ts").alias("fetched_at"), F.struct("ts", "value").alias("latest")))
    counted = largest_as_of(usable, counts, KEYS, "fetched_at", ["latest"]).withColumn("count", F.col("latest.value")).drop("latest")
    before = lambda w: {f"previous_{c}": F.lag(c).over(w) for c in ("fetched_at", "names", "count")}
    pairs = lookback_window(counted, KEYS, [F.col("fetched_at"), F.col("feed_id")], 1, before).where("previous_fetched_at is not null")
    told = pairs.select("feed_id", *KEYS, F.col("previous_fetched_at").alias("previous_at"), "fetched_at",
                        F.size(F.array_except("names", "previous_names")).cast("bigint").alias("new_names"),
                        F.size(F.array_intersect("names", "previous_names")).cast("bigint").alias("kept_names"),
                        (F.col("count") - F.col("previous_count")).alias("growth"))
    unexplained = F.col("growth") - F.col("new_names")
    return told.withColumn("missed", F.when(F.col("kept_names") > 0, F.lit(0).cast("bigint")).when(unexplained < 0, 0)
                           .otherwise(unexplained))


def missed_entries(spark: SparkSession, base: str) -> DataFrame:
    """How many entries were lost between consecutive feed pulls, to decide how often to fetch each feed."""
    return missed_between(feeds(spark, base), polls(spark, base))


def lookalikes(entries: DataFrame) -> DataFrame:
    """Pairs of names of one series that look alike, the later published beside the older.

    Names are compared in lower case without ``-``, ``_``, ``.`` and spaces: equal (``edits`` 0), or one character
    inserted, removed, replaced or swapped with its neighbour (1). Two such names share a form with at most one
    character left out, so only names that meet in such a form are compared.
    """
    form = F.regexp_replace(F.lower("name"), "[-_. ]", "")
    named = entries.where(F.col("name").isNotNull() & F.col("published").isNotNull()).select(
        *KEYS, "name", "published", form.alias("form"))
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length("form"), F.lit(1))),
                          lambda i: F.concat(F.substring("form", F.lit(1), i - 1), F.substr("form", i + 1)))
    met = named.withColumn("met", F.explode(F.array_distinct(F.concat(F.array("form"), shorter))))
    a, b = met.alias("a"), met.alias("b")
    later = F.struct("a.published", "a.name") > F.struct("b.published", "b.name")
    pairs = (a.join(b, (F.col("a.series_id") == F.col("b.series_id")) & (F.col("a.met") == F.col("b.met")) & later)
             .select("a.series_id", "a.name", "a.published", F.col("b.name").alias("older_name"),
                     F.col("b.published").alias("older_published"), F.col("a.form").alias("x"), F.col("b.form").alias("y")).distinct())
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length("x") - 1, F.lit(1))), lambda i: F.col("y") == F.concat(
        F.substring("x", F.lit(1), i - 1), F.substring("x", i + 1, F.lit(1)), F.substring("x", i, F.lit(1)), F.substr("x", i + 2)))
    edits = F.when(F.col("x") == F.col("y"), 0).when((F.levenshtein("x", "y") == 1) | swapped, 1)
    return pairs.withColumn("edits", edits.cast("int")).where("edits is not null").drop("x", "y")


def lookalike_names(spark: SparkSession, base: str) -> DataFrame:
    """Registry entries whose names look like that of an older entry in the same index."""
    return lookalikes(merge_first_seen(spark, base))
