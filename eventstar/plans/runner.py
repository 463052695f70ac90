"""Builds that write tables: the full refresh, one scheduled incremental run, and the
comparison of both.

Tables go under a folder of the shared storage (``spark.checkpoint.dir``), never a
machine-local one. Staging and enriched event tables are partitioned by the month of
the event start: the start time is part of the event identity, so a key never moves
between partitions, and a month holds many events (one partition per event would mean
millions of tiny files).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.flags import value_flags
from ..functions.keys import pack_keys, surrogate_key, unpack_keys
from ..operators.dedup import latest_per_key
from ..operators.watermark import after_watermark, after_watermark_floored
from ..session import shared_dir
from ..settings import Settings
from ..sources.readers import Sources
from ..sources.sinks import KeyedTable, key_bucket, overwrite_table, publish_view, scratch_folder, set_aside
from . import bi, dims, enriched, facts, incremental, quality, staging
from .model import BI_VIEWS, ENRICHED_TABLES, MART_TABLES, STAGING_TABLES, Build

MONTH = "event_start_month"
Measure = Callable[[str, DataFrame], list[Column]]  # aggregates to take of a model while it is written


def _start_month() -> Column:
    return F.trunc("event_start_time", "month")


def storage_frame(name: str, df: DataFrame, build: Build | None = None) -> tuple[DataFrame, list[str]]:
    """The frame as stored (with its storage-only partition column) and its partition columns.

    Partitioned tables are rebalanced on the partition column: adaptive execution then merges small
    months into one task and splits a large month over several (targeting
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so files stay near that size whether a month
    holds a megabyte or a terabyte. Answers are rebalanced before they get their keys, or still in the
    lists of their events, since hashed keys are most of a row and do not compress."""
    def by_month(rows: DataFrame) -> DataFrame:
        return rows.withColumn(MONTH, _start_month()).hint("rebalance", MONTH)

    if name == "int_event_rsvps" and build is not None:
        packed = by_month(pack_keys(build.member_answers, ["event_id"]))
        rows = enriched.with_answer_keys(unpack_keys(packed, ["event_id"]))
        return rows.select(*df.columns, MONTH), [MONTH]
    if name in ("stg_events", "int_events_with_venues", "int_event_rsvps"):
        return by_month(df), [MONTH]
    if name == "stg_event_rsvps" and build is not None:
        return staging.stg_event_rsvps(by_month(build.stg_events), extra=(MONTH,)), [MONTH]
    return df, []


def write_table(spark: SparkSession, name: str, df: DataFrame, path: str, build: Build | None = None,
                measure: Measure | None = None, measured: dict[str, dict] | None = None, by_month: bool = True) -> DataFrame:
    """Write one model and return it read back, without storage-only columns.

    The aggregates that ``measure`` gives for it are taken while the rows are written, without another
    scan, and put into ``measured`` under its name. Without ``by_month`` event tables are stored as their rows
    come, which saves a shuffle of each: for tables that are only read whole."""
    stored, parts = storage_frame(name, df, build) if by_month else (df, [])
    wanted = measure(name, df) if measure else []
    if wanted:
        observation = Observation()
        overwrite_table(stored.observe(observation, *wanted), path, parts)
        measured[name] = observation.get
    else:
        overwrite_table(stored, path, parts)
    back = spark.read.schema(stored.schema).parquet(path)  # an empty table has no file to take a schema from
    return back.select(*df.columns)


def full_refresh(spark: SparkSession, sources: Sources, root: str, settings: Settings | None = None) -> DataFrame:
    """Rebuild every staging, enriched, dimension and fact table in dependency order, each
    read back by the next layer, and publish the BI views over the stored marts.
    Returns one row per table or view with its row count (evaluated lazily)."""
    build = Build(sources, settings)
    counts = []
    for layer, names in (("staging", STAGING_TABLES), ("enriched", ENRICHED_TABLES), ("mart", MART_TABLES)):
        for name in names:
            stored = store_dataset(spark, name, build, root)
            counts.append(stored.agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "rows"))
    for view in BI_VIEWS:
        df = publish_view(build.bi(view), view)
        counts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(view).alias("table_name"), F.lit("bi_view").alias("layer"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def store_dataset(spark: SparkSession, name: str, build: Build, root: str, measure: Measure | None = None,
                  measured: dict[str, dict] | None = None, by_month: bool = True) -> DataFrame:
    """Write one model of ``build`` under ``root``; models built from it then read the stored table.
    ``measure``, ``measured`` and ``by_month`` as in ``write_table``.

    Enriched events are stored with each member's latest answer beside them (column ``answers``),
    so that the three answer models pick those once."""
    if name == "int_events_with_venues":
        build.__dict__["events_with_answers"] = write_table(spark, name, build.events_with_answers, f"{root}/{name}", build,
                                                            measure, measured, by_month)
        stored = build.events_with_answers.drop("answers")
    else:
        stored = write_table(spark, name, build.dataset(name), f"{root}/{name}", build, measure, measured, by_month)
    build.__dict__[name] = stored
    return stored


# What most other tables are built from.
SHARED_TABLES = {"stg_events", "int_events_with_venues", "int_user_memberships_with_groups"}


def stored_build(spark: SparkSession, sources: Sources, root: str, names: set[str], settings: Settings | None = None,
                 measure: Measure | None = None, measured: dict[str, dict] | None = None, by_month: bool = True) -> Build:
    """A build in which the tables ``names``, and those that most others are built from, are stored under ``root``.

    ``measure``, ``measured`` and ``by_month`` as in ``write_table``."""
    build = Build(sources, settings)
    for name in (*STAGING_TABLES, *ENRICHED_TABLES, *MART_TABLES):
        if name in names | SHARED_TABLES:
            store_dataset(spark, name, build, root, measure, measured, by_month)
    return build


# ----------------------------------------------------------------------------- keyed tables
KEYED = {
    "stg_events": ["event_id"],
    "stg_event_rsvps": ["user_event_key"],
    "stg_groups": ["group_id"],
    "stg_users": ["user_id"],
    "stg_memberships": ["membership_key"],
    "stg_venues": ["venue_id"],
    "int_events_with_venues": ["event_id"],
    "int_event_rsvps": ["rsvp_sk"],
    "int_user_memberships_with_groups": ["membership_sk"],
}


def first_run(name: str, sources: Sources) -> Column:
    """The load with which a table's schedule starts, as a scalar subquery."""
    s = sources
    if name == "int_event_rsvps":
        return incremental.first_answered_load(s.events)
    if name == "int_user_memberships_with_groups":
        return incremental.first_joined_load(s.users)
    return incremental.first_load(s.events, s.groups, s.users, s.venues)


# Keyed tables that are built from the numbered events of the replayed runs.
FROM_LOADED_EVENTS = {"stg_events", "stg_event_rsvps", "int_events_with_venues", "int_event_rsvps"}


def replayed_tables(sources: Sources, settings: Settings | None, names: list[str], first: Column,
                    folder: str | None = None) -> dict[str, DataFrame]:
    """Keyed tables after every run over the sources' loads from ``first`` on (one shared schedule;
    pass empty frames for sources the schedule does not read).

    With a ``scratch_folder`` as ``folder``, events that several of the tables need are numbered once and
    read from there."""
    s = sources
    loaded = None
    if folder and len(FROM_LOADED_EVENTS & set(names)) > 1:
        loaded = set_aside(incremental.loaded_events(s.events, first), folder)
    make = {
        "stg_events": lambda: incremental.incremental_stg_events(s.events, first, loaded),
        "stg_event_rsvps": lambda: incremental.incremental_stg_event_rsvps(s.events, first, loaded),
        "stg_groups": lambda: incremental.incremental_stg_groups(s.groups, first),
        "stg_users": lambda: incremental.upsert_stg_users(s.users),
        "stg_memberships": lambda: incremental.incremental_stg_memberships(s.users, first),
        "stg_venues": lambda: incremental.upsert_stg_venues(s.venues),
        "int_events_with_venues": lambda: incremental.incremental_int_events_with_venues(s.events, s.venues, first, loaded=loaded),
        "int_event_rsvps": lambda: incremental.incremental_int_event_rsvps(s.events, s.venues, s.users, first, loaded),
        "int_user_memberships_with_groups": lambda: incremental.incremental_int_user_memberships(
            s.users, s.groups, first, settings),
    }
    return {name: make[name]() for name in names}


# Keyed tables each table's run reads, in dependency order.
NEEDS = {
    "stg_events": ["stg_events"],
    "stg_event_rsvps": ["stg_events", "stg_event_rsvps"],
    "stg_groups": ["stg_groups"],
    "stg_users": ["stg_users"],
    "stg_memberships": ["stg_memberships"],
    "stg_venues": ["stg_venues"],
    "int_events_with_venues": ["stg_events", "stg_venues", "int_events_with_venues"],
    "int_event_rsvps": ["stg_events", "stg_event_rsvps", "stg_users", "stg_venues", "int_events_with_venues",
                        "int_event_rsvps"],
    "int_user_memberships_with_groups": ["stg_groups", "stg_users", "stg_memberships",
                                         "int_user_memberships_with_groups"],
}

# Keyed event tables are partitioned by the month of the event start (storage only), the others by
# a hash of their key.
MONTH_PARTITIONED = {"stg_events", "int_events_with_venues", "int_event_rsvps"}


def following(name: str) -> dict[str, Column]:
    """The keys of a keyed table that follow from its other columns in every row."""
    event = F.col("event_id")
    return {
        "stg_events": {"event_id_clean": event},
        "stg_event_rsvps": {"event_id_clean": event, "user_event_key": surrogate_key("event_id", "user_id")},
        "stg_memberships": {"membership_key": surrogate_key("user_id", "group_id")},
        "int_events_with_venues": {"event_sk": event, "venue_sk": surrogate_key("venue_id")},
        "int_event_rsvps": {"event_sk": event, "event_id_clean": event, "user_sk": surrogate_key("user_id"),
                            "rsvp_sk": surrogate_key("user_id", "event_id")},
    }.get(name, {})


HASHED = ["event_id", "membership_sk", "user_sk", "group_sk", "event_sk", "venue_sk"]


def keyed_tables(spark: SparkSession, root: str, names, settings: Settings | None = None) -> dict[str, KeyedTable]:
    buckets = (settings or Settings()).key_buckets

    def partition(name: str) -> tuple[str, Column]:
        if name in MONTH_PARTITIONED:
            return MONTH, _start_month()
        if name == "stg_event_rsvps":  # an event's answers stay together, so that its id is stored once
            return key_bucket(["event_id"], buckets, "event_bucket")
        return key_bucket(KEYED[name], buckets)

    return {name: KeyedTable(spark, f"{root}/{name}", KEYED[name], partition(name),
                             [key for key in HASHED if key not in following(name)], following(name))
            for name in names}


def incremental_table(spark: SparkSession, sources: Sources, root: str, name: str,
                      settings: Settings | None = None) -> DataFrame:
    """One keyed table after the last run of the schedule given by ``sources``.

    The tables it depends on are laid down as the earlier runs left them (replayed in
    closed form), and the newest load is applied with watermark filters and merges on
    the stored tables. With a single load, that load is run 1 and builds the table."""
    s = sources
    loads = reduce(DataFrame.unionByName, [x.select("ingested_at") for x in (s.events, s.groups, s.users, s.venues)])
    needed = NEEDS[name]
    tables = keyed_tables(spark, root, needed, settings)
    # Looked up once: as subqueries they would scan the sources again in every plan below, wherever it names them.
    times = spark.range(1).select(F.unix_micros(first_run(name, s)), F.unix_micros(loads.agg(F.max("ingested_at")).scalar())).first()
    first, last = (F.timestamp_micros(F.lit(t).cast("long")) for t in times)
    if None in times or times[0] == times[1]:  # no load after run 1
        return tables[name].replace(replayed_tables(s, settings, [name], first)[name])
    before = Sources(*(x.where(F.col("ingested_at") < last) for x in (s.events, s.groups, s.users, s.venues)))
    with scratch_folder(spark) as scratch:
        previous = replayed_tables(before, settings, needed, first, scratch)
        for n in needed:
            tables[n].replace(previous[n])
    return apply_run(spark, tables, s, settings)[name]


def apply_run(spark: SparkSession, tables: dict[str, KeyedTable], seen: Sources, settings: Settings | None = None,
              merged: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """One scheduled run with real merges: each keyed table in ``tables`` takes the rows
    newer than its own high-water mark (or every row, for members and venues) and upserts
    them, in dependency order. ``seen`` are the sources as this run sees them. ``merged``,
    if given, gets the number of rows merged into each table."""
    shared_dir(spark)
    settings = settings or Settings()
    b = Build(seen, settings)
    new: dict[str, DataFrame] = {}

    def upsert(name: str, batch, **kw) -> None:
        if name in tables:
            with scratch_folder(spark) as scratch:
                rows = set_aside(batch(), scratch)  # read several times by the merge
                if merged is not None:
                    merged[name] = rows.count()
                new[name] = tables[name].upsert(rows, **kw)

    def new_events(scratch: str) -> DataFrame:
        stored = tables["stg_events"].read()
        return after_watermark(staging.stg_events(staging.with_newer_occurrences(b.raw_events, stored, scratch)), stored, "event_created_at")

    with scratch_folder(spark) as scratch:
        upsert("stg_events", lambda: new_events(scratch))
    upsert("stg_event_rsvps", lambda: staging.stg_event_rsvps(
        after_watermark_floored(new["stg_events"], tables["stg_event_rsvps"].read(), "event_created_at")),
        reject_duplicate_matches=True)
    upsert("stg_groups", lambda: after_watermark(b.stg_groups, tables["stg_groups"].read(), "created_at"))
    upsert("stg_users", lambda: b.stg_users)
    # A pair's latest join is newer than the mark exactly if one of its joins is, so old ones go before grouping.
    upsert("stg_memberships", lambda: staging.latest_memberships(after_watermark_floored(
        staging.membership_elements(b.raw_users), tables["stg_memberships"].read(), "joined_at")))
    upsert("stg_venues", lambda: b.stg_venues)
    upsert("int_events_with_venues", lambda: enriched.events_with_venues(
        after_watermark(new["stg_events"], tables["int_events_with_venues"].read(), "event_created_at"),
        new["stg_venues"]))

    def latest_answers() -> DataFrame:
        answers = after_watermark(new["stg_event_rsvps"], tables["int_event_rsvps"].read(), "rsvp_last_modified_at")
        latest = latest_per_key(answers, ["event_id", "user_id"], "rsvp_last_modified_at")
        return enrich_answers(latest, new["int_events_with_venues"], new["stg_users"])

    upsert("int_event_rsvps", latest_answers)
    upsert("int_user_memberships_with_groups", lambda: enriched.int_user_memberships_with_groups(
        after_watermark(new["stg_memberships"], tables["int_user_memberships_with_groups"].read(), "joined_at"),
        new["stg_users"], new["stg_groups"], settings))
    return new


def enrich_answers(latest: DataFrame, events_with_venues: DataFrame, users: DataFrame) -> DataFrame:
    """int_event_rsvps columns from latest stg_event_rsvps rows, the stored enriched events
    (inner join) and the member table (left join)."""
    ev = events_with_venues.select(F.col("event_id").alias("e_event_id"), "event_sk", "group_id", "event_name",
                                   "event_status", "event_start_time", F.col("venue_id"))
    u = users.select(F.col("user_id").alias("u_user_id"), F.col("city").alias("user_city"),
                     F.col("country").alias("user_country"))
    joined = (latest.join(ev, latest["event_id"] == ev["e_event_id"], "inner")
              .join(u, latest["user_id"] == u["u_user_id"], "left"))
    return joined.select(
        surrogate_key("user_id", "event_id").alias("rsvp_sk"), surrogate_key("user_id").alias("user_sk"),
        "event_sk", "event_id", "event_id_clean", "group_id", "event_name", "event_status", "event_start_time",
        "venue_id", "user_id", "user_city", "user_country", "rsvp_last_modified_at",
        F.col("rsvp_response").alias("response"), F.col("rsvp_guests").alias("guests"),
        F.lit(1).alias("rsvp_version_number"), *value_flags("rsvp_response", enriched.RESPONSE_FLAGS))


def latest_attributes(df: DataFrame, key: str, attributes: list[str], latest: str) -> DataFrame:
    """``df`` with ``attributes`` of every row as the key's row with the greatest ``latest`` has them.

    Rows merged by different runs may disagree on them. The latest ones are a grouped maximum,
    one row for each key, so a busy key costs no large group."""
    found = (df.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(latest, *attributes)).alias("_latest"))
             .where(F.col("_key").isNotNull()))
    joined = df.join(found, df[key] == found["_key"], "left")
    return joined.select(*(F.when(F.col("_key").isNull(), df[c]).otherwise(F.col(f"_latest.{c}")).alias(c)
                           if c in attributes else df[c] for c in df.columns))


def marts_from_tables(tables: dict[str, DataFrame], settings: Settings | None = None) -> dict[str, DataFrame]:
    """Dimensions and facts rebuilt in full from stored staging and enriched tables.

    Counts of members, groups and venues run over all rows of a key, under its latest attributes."""
    s = settings or Settings()
    ier, memberships = tables["int_event_rsvps"], tables["int_user_memberships_with_groups"]
    iev = latest_attributes(tables["int_events_with_venues"], "venue_id",
                            ["venue_name", "venue_city", "venue_country", "venue_lat", "venue_lon"], "event_created_at")
    ium = latest_attributes(memberships, "user_sk", ["user_city", "user_country", "user_hometown"], "joined_at")
    ium = latest_attributes(ium, "group_sk", ["group_id", "group_name", "group_city", "group_created_at"], "joined_at")
    out = {
        "dim_date": dims.dim_date(tables["stg_events"]),
        "dim_events": dims.dim_events(iev),
        "dim_groups": dims.dim_groups(ium, s),
        "dim_users": dims.dim_users(ium, s),
        "dim_venues": dims.dim_venues(iev, s),
        "fact_group_memberships": facts.fact_group_memberships(memberships, s),
        "fact_group_activity": facts.fact_group_activity(ium),
        "fact_venue_activity": facts.fact_venue_activity(iev),
    }
    out["fact_event_attendance"] = facts.fact_event_attendance_from_rows(out["dim_events"], ier)
    out["fact_rsvps"] = facts.fact_rsvps_from_rows(ier, iev, out["dim_users"], s)
    return out


def scheduled_run(spark: SparkSession, sources: Sources, root: str, settings: Settings | None = None,
                  merged: dict[str, int] | None = None, tables: dict[str, KeyedTable] | None = None) -> dict[str, DataFrame]:
    """Bring the keyed tables under ``root`` (or ``tables``) up to date with ``sources`` and return them.

    The first run finds no tables and builds them in full; every later run merges what is new."""
    tables = tables or keyed_tables(spark, root, KEYED, settings)
    if all(table.exists() for table in tables.values()):
        return apply_run(spark, tables, sources, settings, merged)
    build = Build(sources, settings)
    for name, table in tables.items():
        build.__dict__[name] = table.replace(build.dataset(name))
    return {name: build.dataset(name) for name in KEYED}


def apply_new_load(spark: SparkSession, sources: Sources, root: str, load_from: dt.datetime,
                   settings: Settings | None = None, tables: dict[str, KeyedTable] | None = None) -> tuple[dict[str, DataFrame], dict[str, DataFrame], dict[str, int]]:
    """Two scheduled runs over tables kept under ``root``: a first one over the rows delivered
    before ``load_from``, unless tables are already stored there, and one that merges the rest.
    Marts are rebuilt after each and the BI views published over the last ones. Returns the keyed
    tables and marts before and after, and how many rows were merged into each keyed table."""
    cut = F.lit(load_from).cast("timestamp")
    s = sources
    tables = tables or keyed_tables(spark, root, KEYED, settings)
    stored = {name: table.read() for name, table in tables.items() if table.exists()}
    if len(stored) < len(KEYED):
        earlier = Sources(*(x.where(F.col("ingested_at") < cut) for x in (s.events, s.groups, s.users, s.venues)))
        stored = scheduled_run(spark, earlier, root, settings, tables=tables)
    merged: dict[str, int] = {}
    new = scheduled_run(spark, s, root, settings, merged, tables)
    marts = {name: write_table(spark, name, df, f"{root}/{name}") for name, df in marts_from_tables(new, settings).items()}
    for view in BI_VIEWS:
        publish_view(bi.bi_view(view, marts[bi.BI_SOURCES[view]]), view)
    return stored | marts_from_tables(stored, settings), new | marts, merged


def incremental_run(spark: SparkSession, sources: Sources, root: str, load_from: dt.datetime,
                    settings: Settings | None = None) -> DataFrame:
    """``apply_new_load``, reported as one row for each keyed table and mart with its rows before
    and after, and how many rows were merged."""
    before, after, merged = apply_new_load(spark, sources, root, load_from, settings)
    count = F.count(F.lit(1))
    return reduce(DataFrame.unionByName, (
        before[name].agg(count.alias("rows_before")).select(
            F.lit(name).alias("table_name"), "rows_before", F.lit(merged.get(name)).cast("long").alias("batch_rows"),
            after[name].agg(count).scalar().alias("rows_after"))
        for name in (*KEYED, *MART_TABLES)))


def production_run(spark: SparkSession, sources: Sources, root: str, load_from: dt.datetime, now: dt.datetime,
                   settings: Settings | None = None) -> DataFrame:
    """The whole scheduled job: source freshness, the new load, marts and views, then every declared
    check on the tables as the run leaves them. One row per check; nothing that fails stops it.

    Models that are not kept between runs are checked over all source rows."""
    shared_dir(spark)
    s = sources
    fresh = quality.freshness_checks(quality.source_freshness(s.events, s.groups, s.users, s.venues, now)).checkpoint()
    kept = keyed_tables(spark, root, KEYED, settings)
    _, tables, _ = apply_new_load(spark, s, root, load_from, settings, kept)
    for table in kept.values():  # nobody else has read what this run wrote and replaced
        table.delete_superseded()
    build = Build(s, settings)

    def model(name: str) -> DataFrame:
        return spark.table(name) if name in BI_VIEWS else tables[name] if name in tables else build.dataset(name)

    return fresh.unionByName(quality.run_checks_in_turn(model, quality.ALL_CHECKS))


# ----------------------------------------------------------------------------- drift
DRIFT_KEYS = {
    "stg_events": "event_id", "stg_event_rsvps": "user_event_key", "stg_groups": "group_id", "stg_users": "user_id",
    "stg_memberships": "membership_key", "stg_venues": "venue_id", "int_events_with_venues": "event_id",
    "int_event_rsvps": "rsvp_sk", "int_user_memberships_with_groups": "membership_sk",
}


def table_drift(name: str, full: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Row counts, keys missing from and extra in the incremental table, and full-refresh
    rows whose key is present but whose other columns differ (NULL equals NULL).

    Both tables are reduced to digests of the key and of the other columns, 16 bytes each, and tagged.
    Dealt by key once, two grouped passes (per key and digest, then per key) give every measure
    without joins or another shuffle."""
    others = [c for c in full.columns if c != key]
    digests = [F.unhex(F.md5(F.col(key).cast("string"))).alias("k"),
               F.unhex(F.md5(F.to_json(F.struct(*[F.col(c) for c in others])))).alias("h")]
    tagged = (full.select(*digests, F.lit(1).alias("f"), F.lit(0).alias("i"))
              .unionByName(loaded.select(*digests, F.lit(0).alias("f"), F.lit(1).alias("i")))
              .repartition("k"))
    per_row = tagged.groupBy("k", "h").agg(F.sum("f").alias("f"), F.sum("i").alias("i"))
    per_key = per_row.groupBy("k").agg(F.sum("f").alias("f"), F.sum("i").alias("i"),
                                       F.sum(F.when(F.col("i") == 0, F.col("f"))).alias("unmatched"))
    return per_key.agg(
        F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("full_rows"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("incremental_rows"),
        F.count(F.when((F.col("f") > 0) & (F.col("i") == 0), F.lit(1))).alias("missing_keys"),
        F.count(F.when((F.col("i") > 0) & (F.col("f") == 0), F.lit(1))).alias("extra_keys"),
        F.coalesce(F.sum(F.when(F.col("i") > 0, F.col("unmatched"))), F.lit(0)).cast("long").alias("stale_rows"),
    ).select(F.lit(name).alias("table_name"), "full_rows", "incremental_rows", "missing_keys", "extra_keys",
             "stale_rows")


def drift_report(sources: Sources, settings: Settings | None = None) -> DataFrame:
    """What the incremental loads lost or left stale against a full refresh, per keyed table.
    Each incremental table runs on the schedule of the sources it reads.

    Numbered events are set aside, since several tables are built from them."""
    s = sources
    build = Build(s, settings)
    build.__dict__["stg_events"] = set_aside(build.stg_events)
    inc = incremental
    loaded_events = set_aside(inc.incremental_stg_events(s.events))
    loaded = {
        "stg_events": loaded_events,
        "stg_event_rsvps": staging.stg_event_rsvps(loaded_events),
        "stg_groups": inc.incremental_stg_groups(s.groups),
        "stg_users": inc.upsert_stg_users(s.users),
        "stg_memberships": inc.incremental_stg_memberships(s.users),
        "stg_venues": inc.upsert_stg_venues(s.venues),
        "int_events_with_venues": inc.incremental_int_events_with_venues(s.events, s.venues),
        "int_event_rsvps": inc.incremental_int_event_rsvps(s.events, s.venues, s.users),
        "int_user_memberships_with_groups": inc.incremental_int_user_memberships(s.users, s.groups,
                                                                                 settings=settings),
    }
    parts = [table_drift(name, build.dataset(name), loaded[name], key) for name, key in DRIFT_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------------------------- schema change
def merge_with_schema_change(spark: SparkSession, target: DataFrame, batch: DataFrame, keys: list[str],
                             path: str) -> DataFrame:
    """Store ``target`` as a keyed table, merge ``batch`` into it under the batch's schema
    (new columns NULL on old rows, removed columns dropped) and return the stored result."""
    table = KeyedTable(spark, path, keys)
    table.replace(target)
    return table.upsert(batch)
