"""Session helpers.

`build_session` is a convenience for command-line runs and tests; library
functions take whatever session the caller has and only read its settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast), UTC timestamps and ANSI
# arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName("gridspark")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for intermediate files (`spark.checkpoint.dir`).

    Where it is unset, a local session uses a folder under its warehouse; on a
    cluster that folder may be local to one machine, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and (own := spark.sparkContext.getCheckpointDir()):
        root = own.rstrip("/").rpartition("/")[0]  # Spark adds a folder for each application; streams outlive theirs
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    return root.rstrip("/")


class Folder:
    """A folder in any storage that Spark reaches."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self.storage = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.storage.exists(self.path) and self.storage.getFileStatus(self.path).isDirectory()

    def written(self, start: str) -> str | None:
        """A folder in this one whose name begins with `start` and to which a write was completed."""
        done = self.storage.globStatus(self.path.suffix(f"/{start}*/_SUCCESS"))
        return done[0].getPath().getParent().toString() if done else None

    def delete(self) -> None:
        """For folders that this run made itself only."""
        self.storage.delete(self.path, True)


class Staging:
    """Intermediate tables of one run, written to the shared folder and read back.

    Writing cuts the lineage: later steps start from the files, which outlive
    lost executors. Each instance has a folder of its own and drops only
    tables that it wrote.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/staging-{uuid.uuid4().hex}"
        self._written: dict[int, str] = {}
        self._count = 0

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self._count}"
        self._count += 1
        df.write.parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._written[id(back)] = path
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that `write` returned and nothing needs any more."""
        for table in tables:
            Folder(self.spark, self._written.pop(id(table))).delete()
