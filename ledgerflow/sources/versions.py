"""Versioned tables as plain Parquet folders.

Layout of a table at ``path``::

    path/version=0/part-*.parquet      one complete copy of the table per version
    path/version=1/...
    path/_commits/0.json                written last: marks version 0 as committed
    path/_cleared/2.json                version 2 was interrupted or expired: never read or reused

Every write goes to a new folder, so a job may read the current version while writing the next
one, and each version keeps its own schema. A version counts only once its commit file exists;
an interrupted write leaves a folder without one, which readers skip and the next write steps
over. A version that must be rewritten, to replay a micro-batch or to erase rows, gets a new
folder ``version=N.<token>``, and its commit file is then pointed to it in one step. One writer
per table is assumed.

Files are deleted only in folders that the same run created. Folders of earlier runs that no
commit names any more are reported, for whoever manages the storage to delete.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import fs

VERSION_PREFIX = "version="
CODEC = "zstd"  # every version is a copy, so size counts for more than the time to write it
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class VersionError(LookupError):
    """Raised for a version that does not exist, never finished writing or was removed."""


def _folders(spark: SparkSession, path: str) -> dict[str, int]:
    """Version folders of a table, committed or not, with their version numbers."""
    names = [n for n in fs.list_dirs(spark, path) if n.startswith(VERSION_PREFIX)]
    numbers = {n: n[len(VERSION_PREFIX):].split(".")[0] for n in names}
    return {n: int(v) for n, v in numbers.items() if v.isdigit()}


def _marked(spark: SparkSession, path: str, kind: str) -> set[int]:
    """Version numbers that have a marker file in ``<path>/<kind>``."""
    names = [f.rsplit("/", 1)[-1] for f in fs.list_files(spark, f"{path}/{kind}", recursive=False)]
    return {int(n[:-len(".json")]) for n in names if n.endswith(".json") and not n.startswith("_")}


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers in ascending order, from folder listings alone."""
    return sorted(_marked(spark, path, "_commits") - _marked(spark, path, "_cleared"))


def _commit(spark: SparkSession, path: str, version: int) -> dict:
    return json.loads(fs.read_text(spark, f"{path}/_commits/{version}.json"))


def commits(spark: SparkSession, path: str) -> list[dict]:
    """Committed versions in ascending order, each with its commit details."""
    return [_commit(spark, path, v) for v in committed_versions(spark, path)]


def data_path(path: str, commit: dict) -> str:
    """The folder that holds a committed version's files."""
    return f"{path}/{commit.get('folder', VERSION_PREFIX + str(commit['version']))}"


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Newest committed version, or the newest below ``before`` when it is given."""
    done = [v for v in committed_versions(spark, path) if before is None or v < before]
    return done[-1] if done else None


def next_version(spark: SparkSession, path: str) -> int:
    """A number above every one ever used, also by interrupted and removed versions."""
    used = {*_folders(spark, path).values(), *_marked(spark, path, "_commits"), *_marked(spark, path, "_cleared")}
    return max(used, default=-1) + 1


def write_version(df: DataFrame, path: str, operation: str = "WRITE",
                  extra: dict | None = None, version: int | None = None) -> int:
    """Write ``df`` as the next version and commit it; return the version number.

    A caller that numbers versions itself (a streaming micro-batch uses its batch id) passes
    ``version``. Rewriting that version is then harmless: the new rows go to a folder of their
    own, and readers see the old ones until the commit points to it.
    """
    spark = df.sparkSession
    if version is None:
        version = next_version(spark, path)
    info = {"version": version, "operation": operation,
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    _place(df, path, info | (extra or {}))
    return version


def _place(df: DataFrame, path: str, commit: dict) -> None:
    """Write a version's rows to a new folder, then let its commit name that folder."""
    spark, folder = df.sparkSession, f"{VERSION_PREFIX}{commit['version']}"
    if fs.exists(spark, f"{path}/{folder}"):
        folder += f".{uuid.uuid4().hex[:8]}"
    df.write.option("compression", CODEC).parquet(fs.making(spark, f"{path}/{folder}"))
    fs.write_text(spark, f"{path}/_commits/{commit['version']}.json", json.dumps(commit | {"folder": folder}))


def write_counted(df: DataFrame, path: str, operation: str = "WRITE") -> tuple[int, int]:
    """Write ``df`` as a new version and return (version, rows written).

    The row count is observed while the write runs, so the plan executes once.
    """
    obs = Observation("rows_written")
    v = write_version(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, operation)
    return v, int(obs.get["rows"])


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Rows of ``version``, or of the newest committed version when it is None."""
    done = committed_versions(spark, path)
    if version is None:
        if not done:
            raise VersionError(f"{path} has no committed version")
        version = done[-1]
    if version not in done:
        raise VersionError(f"{path} has no committed version {version}")
    return spark.read.parquet(data_path(path, _commit(spark, path, version)))


def read_as_of(spark: SparkSession, path: str, moment: dt.datetime) -> DataFrame:
    """Rows of the newest version committed at or before ``moment``."""
    eligible = [c for c in commits(spark, path)
                if dt.datetime.fromisoformat(c["committed_at"]) <= moment]
    if not eligible:
        raise VersionError(f"{path} had no committed version at {moment.isoformat()}")
    return read_version(spark, path, eligible[-1]["version"])


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All committed versions as one DataFrame with ``version``, ``committed_at`` and
    ``operation`` in front of the table's columns (schemas are merged by name)."""
    done = commits(spark, path)
    if not done:
        raise VersionError(f"{path} has no committed version")
    rows = spark.read.option("mergeSchema", "true").parquet(*[data_path(path, c) for c in done])
    info = spark.createDataFrame(
        [(data_path("", c)[1:], c["version"], dt.datetime.fromisoformat(c["committed_at"]), c["operation"])
         for c in done], "_folder string, version long, committed_at timestamp, operation string")
    folder = F.element_at(F.split(F.url_decode(F.col("_metadata.file_path")), "/"), -2)
    return (rows.select("*", folder.alias("_folder")).join(F.broadcast(info), "_folder")
            .select("version", "committed_at", "operation", *rows.columns))


def import_log(log: DataFrame, path: str) -> None:
    """Store a version log (``version``, ``committed_at``, ``operation``, columns...) as a
    versioned table, one folder per version, then commit each version in order.

    With a column ``committed``, a version that has a row where it is false was interrupted: its
    rows are stored as the crashed write left them, without a commit.
    """
    spark = log.sparkSession
    finished = F.min("committed") if "committed" in log.columns else F.lit(True)
    meta = (log.groupBy("version")
            .agg(F.unix_micros(F.min("committed_at")).alias("committed_at"), F.min("operation").alias("operation"),
                 finished.alias("finished")).orderBy("version").collect())
    for m in meta:
        fs.making(spark, f"{path}/{VERSION_PREFIX}{m['version']}")
    log.drop("committed_at", "operation", "committed").write.partitionBy("version").parquet(path)
    for m in meta:
        info = {"version": int(m["version"]), "operation": m["operation"],
                "committed_at": (EPOCH + dt.timedelta(microseconds=m["committed_at"])).isoformat()}
        if m["finished"]:
            fs.write_text(spark, f"{path}/_commits/{info['version']}.json", json.dumps(info))


def restore(spark: SparkSession, path: str, version: int) -> int:
    """Write the rows of ``version`` as a new newest version; history is kept."""
    rows = read_version(spark, path, version)
    return write_version(rows, path, operation="RESTORE", extra={"restored_from": version})


def clear_leftovers(spark: SparkSession, path: str) -> list[str]:
    """Delete version folders that no commit names; return those left because earlier runs made them."""
    named = {data_path(path, c) for c in commits(spark, path)}
    return [f for f in (f"{path}/{n}" for n in _folders(spark, path))
            if f not in named and not fs.delete_made(spark, f)]


def _clear(spark: SparkSession, path: str, gone: list[int], reason: str) -> None:
    """Take version numbers out of use for good, then clear their files."""
    for version in gone:
        fs.write_text(spark, f"{path}/_cleared/{version}.json", json.dumps({"version": version, "reason": reason}))
    clear_leftovers(spark, path)


def recover(spark: SparkSession, path: str) -> list[int]:
    """Clear what interrupted writes left behind and return their version numbers.

    Committed versions are not touched, and no number is used again. Raises VersionError if no
    write ever completed. Run it while no write is under way.
    """
    done = committed_versions(spark, path)
    if not done:
        raise VersionError(f"{path} has no committed version to return to")
    interrupted = sorted(set(_folders(spark, path).values()) - set(done) - _marked(spark, path, "_cleared"))
    _clear(spark, path, interrupted, "interrupted")
    return interrupted


def expire(spark: SparkSession, path: str, retention: dt.timedelta) -> list[int]:
    """Remove versions that stopped being current over ``retention`` before the newest commit.

    Reading the table as of any later moment gives the same rows as before. Returns the removed
    versions; asking for one raises VersionError from then on.
    """
    done = [(dt.datetime.fromisoformat(c["committed_at"]), c["version"]) for c in commits(spark, path)]
    if not done:
        return []
    since = done[-1][0] - retention
    first_kept = max((v for moment, v in done if moment <= since), default=done[0][1])
    expired = [v for _, v in done if v < first_kept]
    _clear(spark, path, expired, "expired")
    return expired


def erase(spark: SparkSession, path: str, key: str, listed: DataFrame) -> dict[int, int]:
    """Remove every row whose ``key`` is in ``listed`` from all versions; rows removed per version.

    Each version that holds such a row is written again without it, under its old number, commit
    time and operation. The old folders go once all versions are swapped, and also those that an
    earlier attempt left behind: after a crash, run it again. NULL keys match nothing.
    """
    wanted = listed.select(key).filter(F.col(key).isNotNull()).distinct()
    found = read_log(spark, path).join(wanted, key, "left_semi").groupBy("version").count().collect()
    removed = {int(r["version"]): int(r["count"]) for r in found}
    for commit in commits(spark, path):
        if commit["version"] in removed:
            rows = spark.read.parquet(data_path(path, commit))
            _place(rows.join(wanted, key, "left_anti").select(*rows.columns), path, commit)
    clear_leftovers(spark, path)
    return {v: removed.get(v, 0) for v in committed_versions(spark, path)}
