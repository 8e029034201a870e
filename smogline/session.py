"""Session settings and the shared working folder.

Jobs that write (catalog tables, the fact table, snapshots, stream state)
put their output under one shared folder. On a cluster that folder is the
one named by ``spark.checkpoint.dir``; it must be visible to every
executor. Only a local-mode session without that setting gets a fresh
private folder, so tests and notebooks run without configuration.
"""

from __future__ import annotations

import hashlib
import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PACKAGE_FILE = "smogline-package-"

# Settings every job relies on: ANSI semantics, adaptive execution with
# skew-join splitting, and a UTC session zone for printing instants.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "smogline",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass no ``master`` and let ``spark-submit`` decide; set
    ``spark.checkpoint.dir`` to a shared folder there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local-mode session gets a new private folder as
    its checkpoint folder; any other session must be configured.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="smogline-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder, for one job's output."""
    return "/".join([shared_dir(spark), "smogline", *parts])


def run_key(*parts: str) -> str:
    """A short stable key for a run over the given inputs (used to resume a stopped run).

    The library version is part of the key, so a new release never resumes
    state written by an older one.
    """
    from smogline import __version__

    text = "|".join([__version__, *(p.rstrip("/") for p in parts)])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def ship_package_to_workers(spark: SparkSession | None = None) -> None:
    """Make this package importable in the Python workers, once a session.

    The package goes to every executor as a file of the job, so that executors need no
    install. It must be called before the Python functions of a query are built.
    Functions also travel by value, for those built earlier.
    """
    import smogline
    from pyspark import cloudpickle

    spark = spark or SparkSession.builder.getOrCreate()  # the running one
    cloudpickle.register_pickle_by_value(smogline)
    context = spark.sparkContext
    if any(name.startswith(_PACKAGE_FILE) for name in context._python_includes):
        return
    root = Path(smogline.__file__).parent
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    target = output_dir(spark, "packages", f"{_PACKAGE_FILE}{uuid.uuid4().hex}.zip")
    path = context._jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path, False)
    stream.write(packed.getvalue())
    stream.close()
    context.addPyFile(target)
