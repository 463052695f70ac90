"""Hash keys of the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a surrogate key, and the field separator.
KEY_NULL = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', a NULL field written as KEY_NULL.

    Field order matters: sk(event, user) differs from sk(user, event). NULLs are
    replaced before joining because ``concat_ws`` would skip them.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(KEY_NULL)) for c in cols]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def pack_keys(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Hex keys as bytes, half as long, for a shuffle. Any other text stays as it is; ``unpack_keys`` gives the
    same frame back."""
    for name in names:
        packed = F.unhex(name)
        df = (df.withColumn(f"_{name}_bytes", F.when(F.lower(F.hex(packed)) == F.col(name), packed))
              .withColumn(name, F.when(F.col(f"_{name}_bytes").isNull(), F.col(name))))
    return df


def unpack_keys(df: DataFrame, names: Sequence[str]) -> DataFrame:
    for name in names:
        df = df.withColumn(name, F.coalesce(F.col(name), F.lower(F.hex(f"_{name}_bytes")))).drop(f"_{name}_bytes")
    return df


def sanitize_identifier(col) -> Column:
    """Every character outside [a-zA-Z0-9_] becomes '_' (MD5 hex passes unchanged)."""
    return F.regexp_replace(_col(col), r"[^a-zA-Z0-9_]", "_")
