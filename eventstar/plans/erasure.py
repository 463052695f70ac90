"""Erasing members on request: from the landed sources, from every stored table, and from all figures
that counted them.

A member's own rows are deleted, and their answers leave the lists of the events. Groups they had joined and
events they had answered are counted again. Everything else stays: event ids too, which a new
build might number otherwise. Only partitions that hold something of an erased member are written again.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import epoch_to_timestamp
from ..session import shared_dir
from ..settings import Settings
from ..sources.readers import Sources
from ..sources.sinks import KeyedTable, key_bucket, scratch_folder, set_aside
from . import dims, engagement, facts, history, runner
from .model import Build
from .refresh import among, mart_tables

# Tables that are kept beside the keyed tables and marts, with the columns by which rows are replaced.
FURTHER_KEYS = {
    "users_raw": ["user_id"], "stg_rsvps": ["user_id", "rsvp_time"], "stg_user_memberships": ["user_id"],
    "dimension_history": ["entity", "entity_id"], "fact_user_engagement": ["user_sk", "activity_month"],
    "fact_group_growth": ["group_sk", "growth_month"],
}
OCCURRENCE = ["group_id", "name", "time"]  # landed events have no id: all deliveries of one are replaced together

ANSWER_LISTS = ["events_raw", "stg_events"]
MEMBER_ROWS = ["users_raw", "stg_event_rsvps", "stg_rsvps", "stg_users", "stg_memberships", "stg_user_memberships",
               "int_event_rsvps", "int_user_memberships_with_groups", "dim_users", "fact_rsvps", "fact_group_memberships",
               "dimension_history", "fact_user_engagement"]


# Tables without members or counts of them: an erasure changes nothing there.
UNTOUCHED = {"stg_groups", "stg_venues", "int_events_with_venues", "dim_date", "dim_venues", "fact_venue_activity"}


def stored_tables(spark: SparkSession, root: str, settings: Settings | None = None) -> dict[str, KeyedTable]:
    """The landed events and members and the tables built from them that name or count members, as kept
    under ``root``, and the event dimension, which attendance is counted for."""
    buckets = (settings or Settings()).key_buckets
    month = (runner.MONTH, F.trunc(epoch_to_timestamp("time"), "month"))
    further = {name: KeyedTable(spark, f"{root}/{name}", keys, key_bucket(keys, buckets)) for name, keys in FURTHER_KEYS.items()}
    tables = ({"events_raw": KeyedTable(spark, f"{root}/events_raw", OCCURRENCE, month), "users_raw": further["users_raw"]}
              | runner.keyed_tables(spark, root, runner.KEYED, settings) | mart_tables(spark, root, settings) | further)
    return {name: table for name, table in tables.items() if name not in UNTOUCHED}


def build_tables(spark: SparkSession, sources: Sources, root: str, settings: Settings | None = None) -> dict[str, KeyedTable]:
    """Land the events and members and build every table of ``stored_tables`` in full."""
    settings = settings or Settings()
    tables = stored_tables(spark, root, settings)
    landed = Sources(tables["events_raw"].replace(sources.events), sources.groups,
                     tables["users_raw"].replace(sources.users), sources.venues)
    build = Build(landed, settings)
    further = {
        "dimension_history": lambda: history.dimension_history(landed.groups, landed.users, landed.venues),
        "fact_user_engagement": lambda: engagement.fact_user_engagement(build.int_event_rsvps, build.int_user_memberships_with_groups),
        "fact_group_growth": lambda: engagement.fact_group_growth(build.int_user_memberships_with_groups, settings.as_of),
    }
    for name, table in tables.items():
        if name in further:
            table.replace(further[name]())
        elif name not in ("events_raw", "users_raw"):
            build.__dict__[name] = table.replace(build.dataset(name))
    return tables


def _without(rows: DataFrame, column: Column, values: DataFrame) -> DataFrame:
    """Rows whose ``column`` is none of ``values``, a table with one column; NULL is none of them."""
    return rows.withColumn("_value", column).join(values.toDF("_value"), "_value", "left_anti").drop("_value")


def member_id(name: str) -> Column:
    """The member that a row of a table belongs to, as text."""
    if name == "dimension_history":
        return F.when(F.col("entity") == "member", F.col("entity_id"))
    return F.col("user_id").cast("string")


def erased_answers(events: DataFrame, keys: list[str], members: DataFrame) -> DataFrame:
    """For each event key (columns ``_<key>``) with answers of ``members``, their ids as ``_erased``.

    Not checkpointed, so that no id is left in a file."""
    answers = events.select(*(F.col(k).alias(f"_{k}") for k in keys), F.explode("rsvps.user_id").alias("_member"))
    return (among(answers, F.col("_member").cast("string"), members)
            .groupBy(*(f"_{k}" for k in keys)).agg(F.collect_set("_member").alias("_erased")))


def shorten_lists(events: DataFrame, keys: list[str], answers: DataFrame) -> DataFrame:
    """The events without the answers of ``erased_answers``; a list that loses its last one stays, empty."""
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    left = F.filter("rsvps", lambda a: F.coalesce(~F.array_contains("_erased", a["user_id"]), F.lit(True)))
    return events.join(answers, same, "left").withColumn("rsvps", left).select(*events.columns)


def new_rows(after: DataFrame, before: DataFrame) -> DataFrame:
    """The rows of ``after`` that equal no row of ``before`` in all columns; NULL equals NULL."""
    new, old = after.select(F.struct(*after.columns).alias("_new")), before.select(F.struct(*after.columns).alias("_old"))
    return new.join(old, F.col("_new").eqNullSafe(F.col("_old")), "left_anti")


def erase_members(spark: SparkSession, tables: dict[str, KeyedTable], members: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Erase the members whose ``user_id`` is listed in ``members`` from ``tables`` (see ``stored_tables``).

    Returns one row for each table that names or counts members: its rows before and after, and how many of the
    latter equal no earlier row. Erasing the same members again writes nothing. Each table's replaced files are deleted
    as soon as it is counted, if these ``tables`` objects wrote them. Those of earlier runs are listed by
    ``KeyedTable.superseded``: the erasure is complete when their owner has deleted them."""
    shared_dir(spark)
    settings = settings or Settings()
    report: list[DataFrame] = []
    count = F.count(F.lit(1))

    def finish(name: str, before: DataFrame, changed: DataFrame | None = None) -> None:
        none = F.lit(0).cast("long")
        report.append(before.agg(count.alias("rows_before")).select(
            F.lit(name).alias("table_name"), "rows_before", tables[name].read().agg(count).scalar().alias("rows_after"),
            (none if changed is None else changed.agg(count).scalar()).alias("rows_changed")).checkpoint())
        tables[name].delete_superseded()

    with scratch_folder(spark) as scratch:  # the ids may come from a table that is rewritten, and go with the folder
        gone = set_aside(members.select(F.col("user_id").cast("string").alias("user_id")).where("user_id is not null").distinct(), scratch)
        joined, answered = (among(tables[name].read(), member_id(name), gone)
                            for name in ("int_user_memberships_with_groups", "int_event_rsvps"))
        groups, events = joined.select("group_sk").distinct().checkpoint(), answered.select("event_sk").distinct().checkpoint()
        for name in ANSWER_LISTS:
            before, keys = tables[name].read(), tables[name].keys
            answers = erased_answers(before, keys, gone)
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            affected = before.join(answers, same, "left_semi")
            tables[name].rewrite(affected, partial(shorten_lists, keys=keys, answers=answers))
            finish(name, before, new_rows(shorten_lists(affected, keys, answers), affected))
        for name in MEMBER_ROWS:
            before = tables[name].read()
            tables[name].rewrite(among(before, member_id(name), gone), partial(_without, column=member_id(name), values=gone))
            finish(name, before)

    def left(name: str, key: str, keys: DataFrame) -> DataFrame:
        return among(tables[name].read(), F.col(key), keys)

    memberships = left("int_user_memberships_with_groups", "group_sk", groups)
    counted = {
        "dim_groups": ("group_sk", groups, dims.dim_groups(memberships, settings)),
        "fact_event_attendance": ("event_sk", events, facts.fact_event_attendance_from_rows(
            left("dim_events", "event_sk", events), left("int_event_rsvps", "event_sk", events))),
        "fact_group_activity": ("group_sk", groups, facts.fact_group_activity(memberships)),
        "fact_group_growth": ("group_sk", groups, engagement.fact_group_growth(memberships, settings.as_of)),
    }
    for name, (key, keys, rows) in counted.items():
        before = tables[name].read()
        former = among(before, F.col(key), keys)
        tables[name].rewrite(former, lambda held: _without(held, F.col(key), keys).unionByName(rows))
        finish(name, before, new_rows(rows, former))
    return reduce(DataFrame.unionByName, report)
