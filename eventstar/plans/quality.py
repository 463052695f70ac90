"""Declared data checks of the build, and source freshness.

A check names a model, a column (or a comma-joined column list) and a type, and counts
failures: rows with a NULL (``not_null``), distinct non-NULL values held by more than
one row (``unique``), combinations held by more than one row (``unique_combination``),
or child rows whose non-NULL value is missing from the parent column
(``relationships``). Every check becomes one result row with ``pass`` or ``fail``; a
failing check never stops the others. Checks on one model's NULLs share one scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import epoch_to_timestamp
from ..session import shared_dir

CHECK_COLUMNS = ["model", "column_name", "check_type", "failures", "status"]


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null, unique, unique_combination, relationships
    parent: str | None = None
    parent_column: str | None = None


def _both(model: str, *cols: str) -> list[Check]:
    return [Check(model, c, k) for c in cols for k in ("not_null", "unique")]


def _not_null(model: str, *cols: str) -> list[Check]:
    return [Check(model, c, "not_null") for c in cols]


RAW_CHECKS = [
    *_not_null("raw_events", "group_id", "event_created_at"),
    *_both("raw_groups", "group_id"), *_not_null("raw_groups", "group_name", "created_at"),
    *_both("raw_users", "user_id"),
    *_both("raw_venues", "venue_id"),
]

STAGING_CHECKS = [
    *_both("stg_events", "event_id"), *_not_null("stg_events", "group_id", "event_name", "event_created_at"),
    *_both("stg_event_rsvps", "user_event_key"),
    *_not_null("stg_event_rsvps", "event_id", "event_id_clean", "user_id", "rsvp_last_modified_at", "event_created_at"),
    *_both("stg_groups", "group_id"), *_not_null("stg_groups", "group_name", "created_at"),
    *_both("stg_venues", "venue_id"),
    *_both("stg_group_topics", "topic_key"), *_not_null("stg_group_topics", "group_id"),
    *_both("stg_memberships", "membership_key"), *_not_null("stg_memberships", "user_id", "group_id", "joined_at"),
    *_both("stg_users", "user_id"),
]

MART_KEY_CHECKS = [
    *_both("int_event_rsvps", "rsvp_sk"),
    *_both("int_user_memberships_with_groups", "membership_sk"),
    *_both("int_events_with_venues", "event_sk"),
    *_both("dim_date", "date_id"), *_not_null("dim_date", "date_day"),
    *_both("dim_users", "user_sk", "user_id"),
    *_both("dim_groups", "group_sk", "group_id"),
    *_both("dim_venues", "venue_sk", "venue_id"),
    *_both("fact_rsvps", "rsvp_sk"),
    *_both("dim_events", "event_sk"),
    *_both("fact_group_memberships", "membership_sk"), *_not_null("fact_group_memberships", "user_sk", "group_sk"),
    *_not_null("fact_venue_activity", "venue_sk", "activity_date"),
    *_not_null("fact_group_activity", "group_sk", "activity_date"),
    *_not_null("fact_event_attendance", "event_sk"),
]

MART_RELATIONSHIP_CHECKS = [
    Check("dim_events", "group_id", "relationships", "dim_groups", "group_id"),
    Check("dim_events", "venue_id", "relationships", "dim_venues", "venue_id"),
    Check("dim_events", "event_start_date_id", "relationships", "dim_date", "date_id"),
    Check("dim_events", "event_created_date_id", "relationships", "dim_date", "date_id"),
    Check("fact_venue_activity", "venue_sk", "relationships", "dim_venues", "venue_sk"),
    Check("fact_group_memberships", "user_sk", "relationships", "dim_users", "user_sk"),
    Check("fact_group_memberships", "group_sk", "relationships", "dim_groups", "group_sk"),
    Check("fact_group_activity", "group_sk", "relationships", "dim_groups", "group_sk"),
    Check("fact_event_attendance", "event_sk", "relationships", "dim_events", "event_sk"),
    Check("fact_event_attendance", "attendance_date_id", "relationships", "dim_date", "date_id"),
    Check("fact_venue_activity", "venue_sk,activity_date", "unique_combination"),
    Check("fact_group_activity", "group_sk,activity_date", "unique_combination"),
]

BI_CHECKS = [
    *_both("pbi_dim_date", "date_day"),
    *_both("pbi_dim_groups", "group_sk"),
    *_both("pbi_dim_users", "user_sk"),
    *_both("pbi_dim_venues", "venue_sk"),
    *_both("pbi_fact_events", "event_sk"),
    *_both("pbi_fact_group_memberships", "membership_sk"),
    *_both("pbi_fact_rsvps", "rsvp_sk"),
    *_not_null("pbi_fact_group_activity", "group_sk", "activity_date"),
    *_not_null("pbi_fact_venue_activity", "venue_sk", "activity_date"),
    Check("pbi_fact_group_activity", "group_sk,activity_date", "unique_combination"),
    Check("pbi_fact_venue_activity", "venue_sk,activity_date", "unique_combination"),
]

ALL_CHECKS = RAW_CHECKS + STAGING_CHECKS + MART_KEY_CHECKS + MART_RELATIONSHIP_CHECKS + BI_CHECKS


def _row(model: str, column: str, kind: str, failures) -> list:
    return [F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(kind).alias("check_type"),
            failures.cast("long").alias("failures")]


def not_null_failures(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: rows where it is NULL; all columns in one pass over ``df``."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(*_row(model, c, "not_null", F.col(f"_n{i}"))) for i, c in enumerate(columns)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def unique_failures(df: DataFrame, model: str, column: str) -> DataFrame:
    """Distinct non-NULL values held by more than one row."""
    repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("n")).select(*_row(model, column, "unique", F.col("n")))


def unique_failures_stacked(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """``unique_failures`` for several columns of one table with a single shuffle: each
    row contributes one (column, value) pair per checked column."""
    if len(columns) == 1:
        return unique_failures(df, model, columns[0])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns]))
    per_value = (df.select(pairs.alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull())
                 .groupBy("c", "v").count())
    per_column = per_value.groupBy("c").agg(F.count(F.when(F.col("count") > 1, F.lit(1))).alias("n"))
    # every checked column gets a row, also when it holds no value at all
    counts = F.map_from_entries(F.collect_list(F.struct("c", "n")))
    collected = per_column.agg(counts.alias("m"))
    rows = F.array(*[F.struct(*_row(model, c, "unique", F.coalesce(F.col("m")[c], F.lit(0)))) for c in columns])
    return collected.select(F.explode(rows).alias("r")).select("r.*")


def unique_combination_failures(df: DataFrame, model: str, columns: str) -> DataFrame:
    """Combinations of the comma-separated columns held by more than one row."""
    cols = columns.split(",")
    repeated = df.groupBy(*cols).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("n")).select(*_row(model, columns, "unique_combination", F.col("n")))


def relationship_failures(child: DataFrame, model: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL value is absent from the parent column. Rows are counted per
    value first, so a busy value meets its parent as one row."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    counted = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    orphans = counted.join(keys, counted["_value"] == keys["_parent_key"], "left_anti")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n")).select(*_row(model, column, "relationships", F.col("n")))


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))


def null_measures(checks: Sequence[Check], sources: dict[str, str]) -> Callable[[str, DataFrame], list[Column]]:
    """What to count while a table is written, so that its ``not_null`` checks need no scan. ``sources``
    names the table that each view shows; a view's NULLs are its table's."""
    wanted: dict[str, set[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            wanted.setdefault(sources.get(c.model, c.model), set()).add(c.column)
    return lambda name, df: [F.count_if(F.col(c).isNull()).alias(c) for c in sorted(wanted.get(name, ()))]


def counted_nulls(counts: dict[str, int], model: str, columns: Sequence[str], like: DataFrame) -> DataFrame:
    """``not_null_failures`` from counts taken while the model was written."""
    rows = F.array(*[F.struct(*_row(model, c, "not_null", F.lit(counts[c]))) for c in columns])
    return like.sparkSession.range(1).select(F.explode(rows).alias("r")).select("r.*")


def check_parts(table: Callable[[str], DataFrame], checks: Sequence[Check],
                nulls: dict[str, dict[str, int]] | None = None) -> dict[str, list[DataFrame]]:
    """All ``checks`` over the tables ``table(name)`` returns, as the failure counts of each model.

    ``nulls`` gives, by model, NULL counts that are known already; other models are scanned for them."""
    parts: dict[str, list[DataFrame]] = {c.model: [] for c in checks}
    null_cols: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            null_cols.setdefault(c.model, []).append(c.column)
    for model, cols in null_cols.items():
        known = (nulls or {}).get(model)
        parts[model].append(counted_nulls(known, model, cols, table(model)) if known else not_null_failures(table(model), model, cols))
    unique_cols: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "unique":
            unique_cols.setdefault(c.model, []).append(c.column)
    for model, cols in unique_cols.items():
        parts[model].append(unique_failures_stacked(table(model), model, cols))
    for c in checks:
        if c.kind == "unique_combination":
            parts[c.model].append(unique_combination_failures(table(c.model), c.model, c.column))
        elif c.kind == "relationships":
            parts[c.model].append(relationship_failures(table(c.model), c.model, c.column, table(c.parent), c.parent_column))
    return parts


def _results(parts: Sequence[DataFrame]) -> DataFrame:
    return with_status(reduce(DataFrame.unionByName, parts)).select(*CHECK_COLUMNS)


def run_checks(table: Callable[[str], DataFrame], checks: Sequence[Check],
               nulls: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """All ``checks`` (see ``check_parts``) as one result DataFrame, for tables that are built while they are checked."""
    return _results([part for parts in check_parts(table, checks, nulls).values() for part in parts])


def run_checks_in_turn(table: Callable[[str], DataFrame], checks: Sequence[Check],
                       nulls: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """``run_checks`` for stored tables, at once and one check after another: each gives back the room of its shuffle
    files before the next begins."""
    found = [_results([part]) for parts in check_parts(table, checks, nulls).values() for part in parts]
    shared_dir(found[0].sparkSession)  # for the results
    return reduce(DataFrame.unionByName, [result.checkpoint() for result in found])


# Freshness: warning thresholds in days per source (there is no error level).
FRESHNESS_WARN_DAYS = {"events": 7, "groups": 30, "users": 30, "venues": 30}


def source_freshness(events: DataFrame, groups: DataFrame, users: DataFrame, venues: DataFrame,
                     now: dt.datetime) -> DataFrame:
    """Age of each source's newest record against its warning threshold.

    Events are dated by their newest creation time; the other sources name no time
    column, so their newest load time stands in for the table's modification time.
    An empty source has no newest record and warns."""
    now_lit = F.lit(now).cast("timestamp")
    newest = [
        ("events", events.agg(F.max(epoch_to_timestamp("created")).alias("newest"))),
        ("groups", groups.agg(F.max("ingested_at").alias("newest"))),
        ("users", users.agg(F.max("ingested_at").alias("newest"))),
        ("venues", venues.agg(F.max("ingested_at").alias("newest"))),
    ]
    rows = [df.select(F.lit(name).alias("source"), F.col("newest").cast("timestamp").alias("newest"),
                      F.lit(FRESHNESS_WARN_DAYS[name]).alias("warn_after_days")) for name, df in newest]
    out = reduce(DataFrame.unionByName, rows)
    age = F.timestamp_diff("SECOND", F.col("newest"), now_lit)
    return out.select(
        "source", "newest", age.alias("age_seconds"), "warn_after_days",
        F.when(F.col("newest").isNull() | (age > F.col("warn_after_days") * 86400), F.lit("warn"))
         .otherwise(F.lit("pass")).alias("status"),
    )


def delivery_gaps(folders: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
    """Whether each source's deliveries arrive on time, told from the times of its files alone.

    ``folders`` gives for each source its files, one row each, as the ``binaryFile`` reader lists them; no
    file is opened. Files of one time are one delivery. A source without files warns."""
    times = reduce(DataFrame.unionByName, [
        files.select(F.lit(name).alias("source"), F.date_trunc("second", "modificationTime").alias("at")) for name, files in folders.items()])
    order = Window.partitionBy("source").orderBy("at")
    gap = F.timestamp_diff("SECOND", F.lag("at").over(order), F.col("at"))
    found = times.distinct().withColumn("gap", gap)
    sources = F.explode(F.array(*(F.struct(F.lit(name).alias("source"), F.lit(FRESHNESS_WARN_DAYS[name]).alias("warn_after_days"))
                                  for name in folders)))
    listed = times.sparkSession.range(1).select(sources.alias("s")).select("s.*")
    late = F.col("gap") > F.col("warn_after_days") * 86400
    counted = (listed.join(found, "source", "left").groupBy("source", "warn_after_days").agg(
        F.count("at").alias("deliveries"), F.max("at").alias("newest_file_at"), F.max("gap").alias("longest_gap_seconds"),
        F.count_if(late).alias("late_deliveries")))
    age = F.timestamp_diff("SECOND", F.col("newest_file_at"), F.lit(now).cast("timestamp"))
    fresh = F.coalesce(age <= F.col("warn_after_days") * 86400, F.lit(False))
    return counted.select("source", "deliveries", "newest_file_at", age.alias("age_seconds"), "longest_gap_seconds", "warn_after_days",
                          "late_deliveries", F.when(fresh, F.lit("pass")).otherwise(F.lit("warn")).alias("status"))


def freshness_checks(freshness: DataFrame) -> DataFrame:
    """``source_freshness`` as rows of a check report: a source that warns is one failure."""
    column = F.when(F.col("source") == "events", F.lit("created")).otherwise(F.lit("ingested_at"))
    return freshness.select(F.col("source").alias("model"), column.alias("column_name"), F.lit("freshness").alias("check_type"),
                            (F.col("status") == "warn").cast("long").alias("failures"), "status").select(*CHECK_COLUMNS)
