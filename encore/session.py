"""Spark session settings and shared locations.

The library never creates folders on the machine it runs on: lineage is cut
and intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir``.  Set it in the cluster configuration; tests and
local runs set their own only when it is unset.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings a production session should carry.  AQE re-plans joins from runtime
# sizes (with a sort-merge fallback beyond the broadcast threshold), splits
# skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # lineage checkpoints are removed by Spark once the job that made them no
    # longer references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "encore",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the cluster names none: writing lineage cuts or staged tables
    to a machine-local folder would lose them with the executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and staged tables in the session configuration")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_location(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder (``<checkpoint dir>/encore/...``)."""
    return posixpath.join(checkpoint_root(spark), "encore", *parts)


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder (eagerly) and return it.

    Used where a plan is read several times or grows with each round of an
    iterative job; a lost executor then recomputes from the checkpoint, not
    from the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
