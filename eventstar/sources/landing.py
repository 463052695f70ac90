"""Landing of JSON deliveries as typed tables, with a quarantine for damaged lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SOURCE_SCHEMAS

OTHER_FIELDS = "other_fields"


def parse_lines(lines: DataFrame, name: str) -> DataFrame:
    """``line``, ``damaged``, ``row`` and ``other_fields`` for each JSON line in ``lines(value)``.

    ``row`` has the declared nested schema of the source. ``other_fields`` has what the line holds
    beyond it, as one JSON object (NULL if nothing). A line is damaged if it is anything but exactly
    one object of that schema. Blank lines are left out.

    A JSON parser stops after the first value of a line, so each line is parsed as part of something
    larger that only comes out right if the line holds one whole value: the only element of a list,
    and a field with another one after it."""
    declared = SOURCE_SCHEMAS[name]
    around = T.StructType([T.StructField("row", declared), T.StructField("end", T.IntegerType()), T.StructField("damaged", T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "damaged", "timeZone": "UTC"}
    line = F.col("value")
    known = F.array(*(F.lit(c) for c in declared.names))
    parsed = (lines.where(F.trim("value") != "").select(
        line.alias("line"), F.from_json(F.concat(F.lit('{"row":'), line, F.lit(',"end":1}')), around, options).alias("whole"),
        F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,variant>>").alias("values")))
    one = (F.size("values") == 1) & (F.col("whole.end") == 1) & F.col("whole.row").isNotNull() & F.col("whole.damaged").isNull()
    others = F.map_filter(F.get("values", F.lit(0)), lambda field, _: ~F.array_contains(known, field))
    return parsed.select("line", (~F.coalesce(one, F.lit(False))).alias("damaged"), F.col("whole.row").alias("row"),
                         F.when(F.size(others) > 0, F.to_json(others)).alias(OTHER_FIELDS))


def write_lines(parsed: DataFrame, rows: str, quarantine: str, *more: Column | str) -> None:
    """Write the typed rows of parsed lines, with ``more`` columns, and the damaged lines as they are."""
    parsed.where("damaged").select("line").write.mode("overwrite").text(quarantine)
    parsed.where("not damaged").select("row.*", *more).write.mode("overwrite").parquet(rows)


def land_json(spark: SparkSession, path: str, name: str, root: str) -> DataFrame:
    """Store the lines of one source as the typed table ``root/name`` and return it.

    Damaged lines give no row; they are kept, unchanged, as text under ``root/quarantine/name``."""
    parsed = parse_lines(spark.read.option("lineSep", "\n").text(path), name)
    write_lines(parsed, f"{root}/{name}", f"{root}/quarantine/{name}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{root}/{name}")


def land_sources(spark: SparkSession, paths: dict[str, str], root: str) -> dict[str, DataFrame]:
    """Land several sources, given as source name and path of its JSON lines."""
    return {name: land_json(spark, path, name, root) for name, path in paths.items()}
