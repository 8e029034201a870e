"""Versioned Parquet tables with an atomic switch to the newest version.

A table folder holds one sub-folder per version. A version becomes visible
only when its commit marker is written, after Spark has committed every
file and the version's checks have passed, so readers never see a partial
or failed write, and a failed run leaves the previous version current.
Creating a zero-byte marker is atomic on HDFS and on object stores alike.

A version can extend an earlier one: it then holds only new rows, and a list
of the folders and files whose rows belong to it as well. Nothing is copied, and the new
rows appear together. Files whose rows it holds anew are left out of the list.

Old versions are kept (they serve as history) until :func:`remove_unused` is
called. It removes only what the same process has published.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_MARKER = "_COMMITTED"
EXTENDED_FOLDERS = "_EXTENDS"  # names of the folders and files whose rows a version shares, one a line

_published_here: set[str] = set()  # version folders that this process has written


class ValidationError(ValueError):
    """A new version failed its checks and was not committed."""


class TableChangedError(RuntimeError):
    """Another version was committed while this one was written."""


@dataclass
class Published:
    """A committed version: where it is and the metrics observed while writing it."""

    path: str
    metrics: dict = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        return read_version(spark, self.path, schema)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a plain file (not a folder)."""
    fs, p = _filesystem(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def file_states(spark: SparkSession, paths: list[str]) -> list[str]:
    """Name, size and time of change of every file at or under the paths, in order of name."""
    states = []
    for path in paths:
        fs, p = _filesystem(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            states.append(f"{f.getPath().toUri().getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return sorted(states)


def rename_files(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Give the data files of a folder that the caller has just written another ending."""
    fs, p = _filesystem(spark, folder)
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(old):
            fs.rename(status.getPath(), _filesystem(spark, f"{folder}/{name.removesuffix(old)}{new}")[1])


def mark_committed(spark: SparkSession, version_dir: str) -> None:
    fs, marker = _filesystem(spark, f"{version_dir}/{COMMIT_MARKER}")
    fs.create(marker, False).close()


def is_committed(spark: SparkSession, version_dir: str) -> bool:
    fs, marker = _filesystem(spark, f"{version_dir}/{COMMIT_MARKER}")
    return bool(fs.exists(marker))


def newest_first(spark: SparkSession, table_dir: str, tag: str = "") -> Iterator[str]:
    """Committed version folders of a table, newest first, whose names end with ``tag``.

    Markers are looked up one by one as the caller asks for more.
    """
    fs, root = _filesystem(spark, table_dir)
    if not fs.exists(root):
        return
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    for name in sorted((n for n in names if n.endswith(tag)), reverse=True):
        if is_committed(spark, f"{table_dir}/{name}"):
            yield f"{table_dir}/{name}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    return next(newest_first(spark, table_dir), None)


def version_folders(spark: SparkSession, version_dir: str) -> list[str]:
    """The folders and files that hold a version's rows: its own folder, and what it shares with earlier ones."""
    fs, listed = _filesystem(spark, f"{version_dir}/{EXTENDED_FOLDERS}")
    if not fs.exists(listed):
        return [version_dir]
    stream = fs.open(listed)
    names = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    stream.close()
    return [*(f"{version_dir.rsplit('/', 1)[0]}/{n}" for n in names), version_dir]


def data_files(spark: SparkSession, version_dir: str) -> dict[str, int]:
    """Path and size in bytes of every data file of a version without partition folders."""
    files = {}
    for part in version_folders(spark, version_dir):
        fs, p = _filesystem(spark, part)
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isFile() and name[0] not in "_.":
                files[part if part.endswith(name) else f"{part}/{name}"] = status.getLen()
    return files


def file_key(path: Column | str) -> Column:
    """Version folder and name of the data file at ``path``, which tell files of a table apart."""
    return F.substring_index(path, "/", -2)


def _parts_besides(spark: SparkSession, version_dir: str, replaced: set[str]) -> list[str]:
    """The folders and files of a version without the ``replaced`` files."""
    parts = []
    for part in version_folders(spark, version_dir):
        if any(path.startswith(f"{part}/") for path in replaced):
            parts += [f for f in data_files(spark, version_dir) if f.startswith(f"{part}/") and f not in replaced]
        elif part not in replaced:
            parts.append(part)
    return parts


def read_version(spark: SparkSession, version_dir: str, schema: StructType | None = None) -> DataFrame:
    """All rows of a version."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*version_folders(spark, version_dir))


def read_current(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    """The newest committed version of a table."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return read_version(spark, path, schema)


def new_version_name(tag: str | None = None) -> str:
    return f"v{time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"


def tagged_version(spark: SparkSession, table_dir: str, tag: str) -> str | None:
    """The committed version published under ``tag``, if any."""
    return next(newest_first(spark, table_dir, f"-{tag}"), None)


def keep_newest(spark: SparkSession, published: list[str], count: int) -> None:
    """Remove all but the last ``count`` of the version folders that the caller has published, and forget them."""
    while len(published) > count:
        fs, folder = _filesystem(spark, published.pop(0))
        fs.delete(folder, True)


def _write_parts(spark: SparkSession, version_dir: str, table_dir: str, parts: list[str]) -> None:
    fs, listed = _filesystem(spark, f"{version_dir}/{EXTENDED_FOLDERS}")
    stream = fs.create(listed, False)
    stream.write("\n".join(part[len(table_dir) + 1 :] for part in parts).encode("utf-8"))
    stream.close()


def publish(
    df: DataFrame,
    table_dir: str,
    metrics: list[Column] | None = None,
    validate: Callable[[dict], None] | None = None,
    partition_by: list[str] | None = None,
    tag: str | None = None,
    extends: str | None = None,
    replaces: Iterable[str] = (),
    same_rows: bool = False,
) -> Published:
    """Write ``df`` as a new version of the table and switch readers to it.

    ``metrics`` are aggregate columns observed during the write (the row
    count is always observed as ``rows``); ``validate`` gets them and raises
    to refuse the version, which then stays invisible. No extra pass over
    the data is made for either. ``tag`` names the version (for example a
    run id) so a restarted run can find what it already published.

    With ``extends``, the current version of the same table, its rows belong to the new one too, but for
    those in the files that ``replaces`` names. If another version was committed meanwhile, this one is
    refused with :class:`TableChangedError`, unless it only stores the ``same_rows`` anew: then it
    extends the other version. Commits of two writers within the same instant are not told apart.
    """
    spark = df.sparkSession
    table_dir, replaced = table_dir.rstrip("/"), set(replaces)
    target = f"{table_dir}/{new_version_name(tag)}"
    observation = Observation(f"publish-{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"), *(metrics or []))
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    _published_here.add(target)
    stats = {"rows": 0} | dict(observation.get)
    if validate is not None:
        try:
            validate(stats)
        except ValueError as exc:
            raise ValidationError(f"version {target} refused: {exc}") from exc
    if extends is not None:
        current = current_version(spark, table_dir)
        if current == extends:
            _write_parts(spark, target, table_dir, _parts_besides(spark, current, replaced))
        elif not same_rows or not replaced <= set(data_files(spark, current)):
            raise TableChangedError(f"{table_dir} is now at {current}, not {extends}")
        else:  # a later name, so that the version follows the one committed meanwhile
            written, target = target, f"{table_dir}/{new_version_name(tag)}"
            df.limit(0).write.parquet(target)
            _published_here.add(target)
            _write_parts(spark, target, table_dir, [*_parts_besides(spark, current, replaced), written])
    mark_committed(spark, target)
    return Published(target, stats)


def remove_unused(spark: SparkSession, table_dir: str, in_use: Iterable[str] = ()) -> int:
    """Remove files that neither the current version nor those ``in_use`` need; returns how many.

    ``in_use`` names versions that readers still work with. Only versions that this process has
    published are removed, each one's marker first, so that nobody begins to read it.
    """
    table_dir = table_dir.rstrip("/")
    current = current_version(spark, table_dir)
    kept = {current, *in_use} - {None}
    needed = {file for version in kept for file in data_files(spark, version)}
    removed = 0
    for version in sorted(v for v in _published_here if v.rsplit("/", 1)[0] == table_dir and v not in kept):
        fs, folder = _filesystem(spark, version)
        if not fs.exists(folder) or (not is_committed(spark, version) and version > current):
            continue  # gone, or still being written
        fs.delete(_filesystem(spark, f"{version}/{COMMIT_MARKER}")[1], False)
        own = [s.getPath().getName() for s in fs.listStatus(folder) if s.isFile()]
        unused = [name for name in own if name[0] not in "_." and f"{version}/{name}" not in needed]
        for name in unused:
            fs.delete(_filesystem(spark, f"{version}/{name}")[1], False)
        removed += len(unused)
        if not any(file.startswith(f"{version}/") for file in needed):
            fs.delete(folder, True)
            _published_here.discard(version)
    return removed


def publish_once(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    table_dir: str,
    metrics: list[Column] | None = None,
    validate: Callable[[dict], None] | None = None,
) -> Published:
    """Reuse the table's committed version if there is one, else build and publish it.

    This makes a multi-stage job restartable: stages finished before a stop
    are read back, unfinished ones are rebuilt from scratch.
    """
    existing = current_version(spark, table_dir)
    if existing is not None:
        return Published(existing, {"reused": True})
    return publish(build(), table_dir, metrics=metrics, validate=validate)
