"""Sinks: views, rebuilt tables, partitioned tables, and keyed tables with upsert.

A keyed table is a folder of numbered versions (``v000001``, ...). A partition is made of pieces, one for
each version that wrote to it. An upsert rewrites only the partitions that hold a row it replaces; rows
with new keys become a further piece of theirs. Everything else stays where it is, and no job ever
overwrites the files it reads. The file that lists a version's pieces is written last: a failed
write leaves the previous version current. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import pack_keys, unpack_keys
from ..session import new_run_dir

VERSION_FILE = "_version.json"  # a version's columns and pieces
BUCKET = "key_bucket"
COMPRESSION = "zstd"  # hashed keys, most of many tables, take half the room of the default's
MOST_PIECES = 30  # a partition of more is put together by the next upsert that touches it
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a NULL partition value


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model without storing it."""
    df.createOrReplaceTempView(name)
    return df


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Rebuild a table in full (also the full refresh of a keyed table). Static overwrite:
    the whole folder is replaced and the ``_SUCCESS`` marker lands at its root."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared folder for tables that are read only inside the ``with`` block; deleted after it."""
    folder = new_run_dir(spark, "scratch")
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def set_aside(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute a frame once and read it back from a table of its own in the shared folder, for frames that
    are read several times. Unlike the rows of a checkpoint, the table is compressed and read by column.
    With a ``scratch_folder`` as ``folder`` the table goes when that does."""
    path = f"{folder}/{uuid.uuid4().hex[:12]}" if folder else new_run_dir(df.sparkSession, "set-aside")
    overwrite_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], hashed: Sequence[str] = (),
                      follow: Mapping[str, Column] | None = None) -> None:
    """Lay a table out by partition columns. The rebalance hint lets adaptive execution
    put a small partition in one file and split a large one into several.

    Hashed keys are most of many rows and do not compress: those in ``hashed`` are shuffled as bytes, and
    the columns in ``follow``, which follow from others, are left out and computed again afterwards."""
    follow = {name: column for name, column in (follow or {}).items() if name in df.columns}
    hashed = [name for name in hashed if name in df.columns]
    narrow = pack_keys(df.drop(*follow), hashed).hint("rebalance", *cols)
    overwrite_table(unpack_keys(narrow, hashed).withColumns(follow).select(*df.columns), path, cols)


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Put the target onto the batch's schema: columns new in the batch are NULL on old
    rows, columns the batch no longer has are dropped, changed types are cast."""
    have = set(target.columns)
    return target.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in batch.schema.fields
    ])


class DuplicateKeyError(ValueError):
    """Several batch rows carry a key that already names a stored row."""


def merge_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert as a DataFrame: a batch row replaces the target row with its key, other
    batch rows are inserted, nothing is deleted. The result has the batch's columns.
    Keys compare NULL-safe, as a merge on a keyed table would."""
    return without_keys(sync_columns(target, batch), batch.select(*keys).distinct(), keys).unionByName(batch)


def without_keys(rows: DataFrame, gone: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose key is not among those of ``gone``; NULL equals NULL."""
    return rows.join(gone, [rows[k].eqNullSafe(gone[k]) for k in keys], "left_anti")


def duplicate_matched_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch keys held by several batch rows that also name a stored row."""
    keys = list(keys)
    repeated = batch.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    stored = target.select(*keys).distinct()
    return repeated.join(stored, [repeated[k].eqNullSafe(stored[k]) for k in keys], "left_semi")


def key_bucket(keys: Sequence[str], buckets: int, name: str = BUCKET) -> tuple[str, Column]:
    """A partition column for tables whose key has no natural one: a hash of the key, or under another
    ``name`` of columns that the key is made of."""
    return f"{name}_of_{buckets}", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


class KeyedTable:
    """A Parquet table kept between runs, changed only by upserts and deletes."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], partition: tuple | None = None,
                 hashed: Sequence[str] = (), follow: Mapping[str, Column] | None = None):
        """``partition`` is an optional (name, Column) storage-only partition column, added on write
        and dropped on read. It must follow from the key: a key never moves to another partition.
        ``hashed`` and ``follow`` as in ``write_partitioned``."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition = partition
        self.hashed, self.follow = hashed, follow
        self._written: set[str] = set()  # versions that this object wrote

    # -- file system access through Hadoop, so any shared store works --------------
    def _file(self, *names: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path("/".join((self.path, *names)))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self, *names: str) -> list[str]:
        path, fs = self._file(*names)
        return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()) if fs.exists(path) else []

    def _numbers(self) -> list[int]:
        return [int(name[1:]) for name in self._folders() if name[0] == "v" and name[1:].isdigit()]

    def versions(self) -> list[int]:
        """The committed versions, oldest first."""
        def committed(n: int) -> bool:
            path, fs = self._file(f"v{n:06d}", VERSION_FILE)
            return fs.exists(path)
        return [n for n in self._numbers() if committed(n)]

    def _describe(self, n: int) -> tuple[T.StructType, dict[str, list[str]]]:
        """A version's columns, and for each of its partitions the versions that wrote its pieces."""
        path, fs = self._file(f"v{n:06d}", VERSION_FILE)
        stream = fs.open(path)
        try:
            told = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return T.StructType.fromJson(told["schema"]), told["partitions"]

    def _commit(self, version: str, schema: T.StructType, partitions: dict[str, list[str]]) -> None:
        draft, fs = self._file(version, f"{VERSION_FILE}.draft")
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "partitions": partitions}).encode("utf-8")))
        out.close()
        if not fs.rename(draft, self._file(version, VERSION_FILE)[0]):
            raise OSError(f"could not commit {version} of {self.path}")

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"keyed table {self.path} has no committed version")
        return self._read(*self._describe(versions[-1]))

    def _read(self, schema: T.StructType, partitions: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.path}/{version}/{part}".rstrip("/") for part, pieces in sorted(partitions.items()) for version in pieces]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, kept: dict[str, list[str]] | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Commit ``df`` and the pieces ``kept`` from earlier versions as the next version."""
        version = f"v{max(self._numbers(), default=0) + 1:06d}"
        self._written.add(version)
        if self.partition:
            name, column = self.partition
            write_partitioned(df.withColumn(name, column), f"{self.path}/{version}", [name], self.hashed, self.follow)
            written = [folder for folder in self._folders(version) if folder.startswith(f"{name}=")]
        else:
            overwrite_table(df, f"{self.path}/{version}")
            written = [""]
        kept = kept or {}
        self._commit(version, schema or df.schema, kept | {part: [*kept.get(part, []), version] for part in written})
        return self.read()

    def replace(self, df: DataFrame) -> DataFrame:
        """Full refresh: the next version is ``df``."""
        return self._write(df)

    def _with_folder(self, rows: DataFrame) -> DataFrame:
        """The keys of some rows and the partition that each belongs to."""
        name, column = self.partition or ("", None)
        folder = F.lit("") if column is None else F.concat(F.lit(f"{name}="), F.coalesce(column.cast("string"), F.lit(NO_VALUE)))
        return rows.select(*self.keys, folder.alias("_folder"))

    def upsert(self, batch: DataFrame, reject_duplicate_matches: bool = False, delete: DataFrame | None = None) -> DataFrame:
        """Merge ``batch`` on the table's keys, drop the rows whose keys ``delete`` lists (with the columns
        that the partition follows from), and commit the result as the next version.

        Keys are compared with the partitions of the batch only, and only partitions with a key that
        is already stored are written again, unless the batch brings other columns or the table is to
        be partitioned in another way than it was."""
        versions = self.versions()
        if not versions:
            return self._write(batch)
        schema, kept = self._describe(versions[-1])
        same_columns = _types(schema) == _types(batch.schema)
        folder = f"{self.partition[0]}=" if self.partition else ""
        same_layout = same_columns and all(part.startswith(folder) for part in kept)
        changed = self._with_folder(batch)
        if delete is not None:
            changed = changed.unionByName(self._with_folder(delete))
        changed = changed.distinct()
        touched = _names(changed)
        if same_layout and not touched:
            return self._read(schema, kept)
        near = self._read(schema, {part: pieces for part, pieces in kept.items() if part in touched or not same_layout})
        if reject_duplicate_matches and not duplicate_matched_keys(near, batch, self.keys).isEmpty():
            raise DuplicateKeyError(f"several batch rows share a key already stored in {self.path}")
        stored = near.select(*self.keys)
        replaced = _names(changed.join(stored, [changed[k].eqNullSafe(stored[k]) for k in self.keys], "left_semi"))
        rewritten = {part: pieces for part, pieces in kept.items()
                     if not same_layout or part in replaced or part in touched and len(pieces) >= MOST_PIECES}
        untouched = {part: pieces for part, pieces in kept.items() if part not in rewritten}
        stays = without_keys(sync_columns(self._read(schema, rewritten), batch), changed.select(*self.keys), self.keys)
        return self._write(stays.unionByName(batch), untouched, schema if same_columns else None)

    def rewrite(self, rows: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Commit a version in which the partitions that hold any of ``rows`` are replaced by ``change`` of what
        they hold. Others stay as they are; without any rows there is no new version."""
        schema, kept = self._describe(self.versions()[-1])
        touched = _names(self._with_folder(rows))
        if not touched:
            return self._read(schema, kept)
        folder = f"{self.partition[0]}=" if self.partition else ""
        if not all(part.startswith(folder) for part in kept):  # partitioned in another way than it is to be
            touched = set(kept)
        held = self._read(schema, {part: pieces for part, pieces in kept.items() if part in touched})
        return self._write(change(held), {part: pieces for part, pieces in kept.items() if part not in touched}, schema)

    def superseded(self) -> list[str]:
        """Folders under the table that its current version does not read. They stay for readers of
        earlier versions; whoever runs the table may delete them when there are none."""
        versions = self.versions()
        current = self._describe(versions[-1])[1] if versions else {}
        used = {(part, version) for part, pieces in current.items() for version in pieces}
        parts = [(part, f"v{n:06d}") for n in versions
                 for part in ([""] if not self.partition else self._folders(f"v{n:06d}"))]
        return [f"{self.path}/{version}/{part}".rstrip("/") for part, version in parts if (part, version) not in used]

    def delete_superseded(self) -> None:
        """Delete the superseded folders that this object wrote; those of earlier runs stay."""
        for folder in self.superseded():
            names = folder.removeprefix(f"{self.path}/").split("/")
            if names[0] in self._written:
                path, fs = self._file(*names)
                fs.delete(path, True)


def _names(keys: DataFrame) -> set[str]:
    """The partitions of some keys: one name for each, never the keys themselves."""
    return {r[0] for r in keys.select("_folder").distinct().collect()}


def _types(schema: T.StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}
