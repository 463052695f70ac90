"""Marts kept between runs and brought up to date by what a new load touches.

A new delivery of a member changes that member and their memberships; one of a group, everyone who
joined it; one of an event, all events that share its identity, since their ids are numbered
together, and their venues. ``touched_keys`` follows these paths. Only rows with a touched key are built again,
from all sources, and compared with the stored ones: what differs is written to the marts and handed
on as a change feed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..session import shared_dir
from ..settings import Settings
from ..sources.readers import Sources
from ..sources.sinks import KeyedTable, key_bucket, scratch_folder, set_aside
from . import facts, runner, staging
from .model import Build

MART_KEYS = {
    "dim_date": ["date_id"], "dim_events": ["event_sk"], "dim_groups": ["group_sk"], "dim_users": ["user_sk"],
    "dim_venues": ["venue_sk"], "fact_event_attendance": ["event_sk"], "fact_rsvps": ["rsvp_sk"],
    "fact_group_memberships": ["membership_sk"], "fact_group_activity": ["group_sk", "activity_date"],
    "fact_venue_activity": ["venue_sk", "activity_date"],
}
# The column by which a mart's rows are built again together, where that is not its key.
SCOPES = {"fact_rsvps": "event_sk", "fact_group_activity": "group_sk", "fact_venue_activity": "venue_sk"}


def mart_tables(spark: SparkSession, root: str, settings: Settings | None = None) -> dict[str, KeyedTable]:
    buckets = (settings or Settings()).key_buckets
    follow = {"fact_rsvps": {"event_sk": F.col("event_id"), "user_sk": surrogate_key("user_id"),
                             "rsvp_sk": surrogate_key("user_id", "event_id")}}
    return {name: KeyedTable(spark, f"{root}/{name}", keys, key_bucket(keys, buckets),
                             [key for key in runner.HASHED if key not in follow.get(name, {})], follow.get(name))
            for name, keys in MART_KEYS.items()}


def _identity() -> Column:
    return F.xxhash64(*staging.identity_keys())


def among(df: DataFrame, column: Column, values: DataFrame) -> DataFrame:
    """Rows whose ``column`` is one of ``values``, a table with one column."""
    marked = df.withColumn("_value", column)
    return marked.join(values.toDF("_value"), "_value", "left_semi").drop("_value")


def _all(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, parts).distinct()


def touched_keys(build: Build, new: Build, stored: dict[str, DataFrame], scratch: str) -> dict[str, DataFrame]:
    """Keys, one column each, whose mart rows a load may change, as tables in the folder ``scratch``.

    ``build`` reads all sources, ``new`` the new load alone, and ``stored`` are the marts before it."""
    user, group = surrogate_key("user_id"), surrogate_key("group_id")
    members = set_aside(new.raw_users.select(user.alias("k")).distinct(), scratch)
    groups = set_aside(new.raw_groups.select(group.alias("k")).distinct(), scratch)
    joined = build.stg_memberships
    in_groups = among(joined, group, groups)
    pairs = _all(among(joined, user, members).select(surrogate_key("user_id", "group_id").alias("k")),
                 in_groups.select(surrogate_key("user_id", "group_id").alias("k")))
    # Groups count their members and days: a member who only moved house does not touch them.
    latest = among(joined, user, members).select(surrogate_key("user_id", "group_id").alias("membership_sk"), "joined_at", group.alias("k"))
    known = stored["fact_group_memberships"].select("membership_sk", F.col("joined_at").alias("before"))
    moved = latest.join(known, "membership_sk", "left").where(F.col("before").isNull() | ~F.col("joined_at").eqNullSafe(F.col("before")))

    venues = new.raw_venues.select("venue_id").distinct()
    first_time = members.join(stored["dim_users"], F.col("k") == F.col("user_sk"), "left_anti")
    answered = build.raw_events.select(_identity().alias("i"), F.explode("rsvps.user_id").alias("user_id"))
    identities = set_aside(_all(new.raw_events.select(_identity().alias("i")),
                                among(build.raw_events, F.col("venue_id"), venues).select(_identity().alias("i")),
                                among(answered, surrogate_key("user_id"), first_time).select("i")), scratch)
    visited = among(build.raw_events, _identity(), identities).select("venue_id").where("venue_id is not null")
    found = {"users": _all(members, in_groups.select(user.alias("k"))), "groups": _all(groups, moved.select("k")),
             "memberships": pairs, "venues": _all(venues, visited)}
    return {name: set_aside(keys, scratch) for name, keys in found.items()} | {"identities": identities}


def _built_from(sources: Sources, settings: Settings | None, numbered: bool = True, **given: DataFrame) -> Build:
    """A build in which some models are given."""
    build = Build(sources, settings, numbered)
    build.__dict__.update(given)
    return build


def rebuilt_rows(spark: SparkSession, sources: Sources, touched: dict[str, DataFrame], root: str,
                 settings: Settings | None = None) -> dict[str, tuple[DataFrame, DataFrame | None]]:
    """For each mart the rows with a touched key, built from all sources, and the touched values of
    its scope (``None``: the whole mart)."""
    whole = Build(sources, settings)
    user, group = surrogate_key("user_id"), surrogate_key("group_id")

    def memberships(column: Column, keys: str) -> Build:
        return _built_from(sources, settings, stg_memberships=among(whole.stg_memberships, column, touched[keys]))

    by_user, by_group = memberships(user, "users"), memberships(group, "groups")
    by_pair = memberships(surrogate_key("user_id", "group_id"), "memberships")
    by_event = _built_from(sources, settings, raw_events=among(whole.raw_events, _identity(), touched["identities"]))
    runner.store_dataset(spark, "int_events_with_venues", by_event, root)  # three marts are built from these
    by_venue = _built_from(sources, settings, False, raw_events=among(whole.raw_events, F.col("venue_id"), touched["venues"]))
    events = by_event.int_events_with_venues.select("event_sk")
    venues = touched["venues"].select(surrogate_key("venue_id").alias("venue_sk"))
    answers = facts.fact_rsvps(by_event.event_answers, facts.membership_user_ids(whole.stg_memberships), settings)
    return {
        "dim_date": (_built_from(sources, settings, False).dim_date, None),
        "dim_events": (by_event.dim_events, events),
        "dim_groups": (by_group.dim_groups, touched["groups"]),
        "dim_users": (by_user.dim_users, touched["users"]),
        "dim_venues": (by_venue.dim_venues, venues),
        "fact_event_attendance": (by_event.fact_event_attendance, events),
        "fact_rsvps": (answers, events),
        "fact_group_memberships": (by_pair.fact_group_memberships, touched["memberships"]),
        "fact_group_activity": (by_group.fact_group_activity, touched["groups"]),
        "fact_venue_activity": (by_venue.fact_venue_activity, venues),
    }


def row_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that only one side has, or whose other columns differ, with ``change``.

    Both sides are reduced to key and digest and grouped once; NULL equals NULL."""
    digest = F.md5(F.to_json(F.struct(*(c for c in after.columns if c not in keys))))
    nothing = F.lit(None).cast("string")
    both = (before.select(*after.columns).select(*keys, digest.alias("old"), nothing.alias("new"))
            .unionByName(after.select(*keys, nothing.alias("old"), digest.alias("new"))))
    change = (F.when(F.col("old").isNull(), F.lit("insert")).when(F.col("new").isNull(), F.lit("delete"))
              .when(F.col("old") != F.col("new"), F.lit("update")))
    return (both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .select(*keys, change.alias("change")).where("change is not null"))


def refresh_marts(spark: SparkSession, sources: Sources, root: str, load_from: dt.datetime,
                  settings: Settings | None = None) -> DataFrame:
    """Bring the marts under ``root`` up to date with what was delivered from ``load_from`` on.

    The first run finds no marts and builds them over the earlier deliveries. Returns the change feed,
    stored as a table: ``mart``, ``row_key``, ``activity_date`` and whether the row was inserted, updated
    or deleted. A load that is applied again changes nothing and gives an empty feed."""
    shared_dir(spark)
    cut = F.lit(load_from).cast("timestamp")
    tables = mart_tables(spark, root, settings)
    frames = (sources.events, sources.groups, sources.users, sources.venues)
    if not all(table.exists() for table in tables.values()):
        with scratch_folder(spark) as start:
            earlier = runner.stored_build(spark, Sources(*(x.where(F.col("ingested_at") < cut) for x in frames)), start, set(), settings)
            for name, table in tables.items():
                table.replace(earlier.dataset(name))
    stored = {name: table.read() for name, table in tables.items()}
    new = Build(Sources(*(x.where(F.col("ingested_at") >= cut) for x in frames)), settings)
    feed = []
    run = f"{root}/touched-{len(tables['dim_date'].versions())}-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}"
    with scratch_folder(spark) as found:
        touched = touched_keys(Build(sources, settings), new, stored, found)
        for name, (rows, scope) in rebuilt_rows(spark, sources, touched, found, settings).items():
            keys = MART_KEYS[name]
            with scratch_folder(spark) as scratch:
                rows = set_aside(rows, scratch)  # compared and written
                before = stored[name] if scope is None else among(stored[name], F.col(SCOPES.get(name, keys[0])), scope.distinct())
                changes = set_aside(row_changes(before, rows, keys), found)
                same = [rows[k].eqNullSafe(changes[k]) for k in keys]
                gone = changes.where("change = 'delete'").drop("change")
                tables[name].upsert(set_aside(rows.join(changes, same, "left_semi"), scratch), delete=gone)
            tables[name].delete_superseded()  # of a start built above; marts of earlier runs keep their files
            day = F.col("activity_date") if "activity_date" in keys else F.lit(None).cast("date")
            feed.append(changes.select(F.lit(name).alias("mart"), F.col(keys[0]).cast("string").alias("row_key"),
                                       day.alias("activity_date"), "change"))
        return runner.write_table(spark, "changes", reduce(DataFrame.unionByName, feed), f"{run}/changes")
