"""Topics suggested for groups, learned from the groups that list some."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

EVERY_GROUP = ""  # a word that every group has: its best topics are the most common ones


def suggest_topics(groups: DataFrame) -> DataFrame:
    """For every group the topic that one of its words points to most clearly.

    A word of a name, description or city points to a topic as strongly as the share of tagged groups with the word that
    list it, the group itself left out, so a group's own topics do not count. One more group without the topic is
    assumed, which keeps rare words from deciding. Groups whose words say nothing get the most common topic. Topics are compared in lower case without outer spaces.

    A word keeps only its topics of the greatest count and of one less: leaving one group out can put
    no other in front. Counts are written before the join, so that adaptive execution can split frequent words."""
    shared_dir(groups.sparkSession)
    own = F.transform("topics", lambda t: F.lower(F.trim(t)))
    own = F.array_distinct(F.filter(F.coalesce(own, F.array().cast("array<string>")), lambda t: t.isNotNull() & (t != "")))
    text = F.lower(F.concat_ws(" ", "group_name", "group_description", "city"))
    words = F.array_distinct(F.concat(F.array(F.lit(EVERY_GROUP)), F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}+#]+)"))))
    known = groups.select("group_id", own.alias("own"), words.alias("words")).withColumn("is_tagged", F.size("own") > 0)

    tagged = known.where("is_tagged").select(F.explode("words").alias("word"), "own")
    holders = tagged.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    listed = tagged.select("word", F.explode("own").alias("topic")).groupBy("word", "topic").agg(F.count(F.lit(1)).alias("listed"))
    most = F.max("listed").over(Window.partitionBy("word"))
    pointers = (listed.withColumn("most", most).where("listed >= most - 1").join(holders, "word")
                .select("word", "topic", "listed", "holders").checkpoint())

    met = known.select("group_id", "own", "is_tagged", F.explode("words").alias("word")).join(pointers, "word")
    others = F.col("listed") - F.array_contains("own", F.col("topic")).cast("int")
    share = others / (F.col("holders") - F.col("is_tagged").cast("int") + 1)
    best = (met.where(others > 0).groupBy("group_id")
            .agg(F.min(F.struct((-share).alias("share"), (-others).alias("others"), "topic")).alias("best")))
    return (known.select("group_id", "is_tagged").join(best, "group_id", "left")
            .select("group_id", "is_tagged", F.col("best.topic").alias("suggested_topic")))
