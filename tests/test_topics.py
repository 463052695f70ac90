"""Suggested topics. The groups are made up for the test."""

from eventstar.plans.topics import suggest_topics

OTHERS = [("8", "Rust Lab", None, None, ["rust"]), ("9", "Jazz Trio", None, None, ["jazz"]), ("10", "Yoga", None, None, ["yoga"])]
SCHEMA = "group_id string, group_name string, group_description string, city string, topics array<string>"


def suggested(spark, rows):
    return {r.group_id: (r.is_tagged, r.suggested_topic) for r in suggest_topics(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_words_point_to_topics_of_other_groups(spark):
    rows = [("1", "Chess Nights", None, "Kestrow", [" Chess", "wine"]), ("2", "Chess Circle", "", None, ["chess", None, " "]),
            ("3", "Wine Club", None, "Velmora", ["WINE"]), ("4", "Old wine", None, None, ["wine", "wine"]),
            ("5", "CHESS for all", None, None, None), ("6", None, None, None, []), ("7", "A glass of wine", None, None, [" "])]
    others = {g for g, *_ in OTHERS}
    found = {g: told for g, told in suggested(spark, rows + OTHERS).items() if g not in others}
    assert {g: tagged for g, (tagged, _) in found.items()} == {"1": True, "2": True, "3": True, "4": True, "5": False, "6": False, "7": False}
    assert {g: topic for g, (_, topic) in found.items()} == {"1": "chess", "2": "chess", "3": "wine", "4": "wine", "5": "chess", "6": "wine", "7": "wine"}


def test_own_topics_have_no_influence(spark):
    others = [*OTHERS, ("1", "Chess Nights", None, None, ["chess"]), ("2", "Wine House", None, None, ["wine"]), ("3", "Wine Bar", None, None, ["wine"])]
    for own in (["chess"], ["wine"], ["wine", "chess"], ["rust"], None):
        assert suggested(spark, [*others, ("4", "Chess Club", None, None, own)])["4"][1] == "chess"
    assert suggested(spark, [("1", "Chess", None, None, ["chess"]), ("2", "Chess", None, None, None)]) == {"1": (True, None), "2": (False, "chess")}
    assert suggested(spark, []) == {}
