"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every session of the library wants: adaptive execution re-plans
# joins and shuffle sizes at runtime and splits skewed join partitions;
# timestamps are read and printed in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.panelcraft.outputDir"


def build_session(
    app_name: str = "panelcraft",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``master`` is left to the launcher (``spark-submit``) when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names for this session.

    Reads ``SparkContext.getCheckpointDir()`` first (set by
    ``spark.checkpoint.dir`` or ``setCheckpointDir``), then the session
    setting, and makes it the context's checkpoint folder.  When neither is
    set, a session running in local mode (one machine, so a local folder is
    shared by all its tasks) gets a new temporary folder; any other session
    raises, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared checkpoint folder: set spark.checkpoint.dir for the session"
            )
        found = tempfile.mkdtemp(prefix="panelcraft-checkpoints-")
    sc.setCheckpointDir(found)
    return sc.getCheckpointDir() or found


def output_dir(spark: SparkSession) -> str:
    """Folder under which jobs store their result tables.

    ``spark.panelcraft.outputDir`` when set, else a ``panelcraft-tables``
    folder beside the shared checkpoint folder's contents.
    """
    chosen = spark.conf.get(OUTPUT_DIR_CONF, None)
    if chosen:
        return chosen
    return os.path.join(checkpoint_dir(spark), "panelcraft-tables")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Later stages read the checkpoint instead of recomputing ``df`` from its
    sources, and a lost executor only costs re-reading checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
