"""Where jobs keep their own files: under the cluster's shared checkpoint folder.

Jobs that must write (reports, snapshots, streaming checkpoints) take an
explicit path; when none is given they use a fresh folder under the shared
folder named by ``spark.checkpoint.dir``.  A session without that setting
falls back to its table warehouse (``spark.sql.warehouse.dir``) if that is on
shared storage or the session runs on one machine; jobs never pick a
machine-local folder on a cluster.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the table warehouse."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("spark.checkpoint.dir is not set; give the job an explicit output path")
        one_machine = spark.sparkContext.master.startswith("local")
        if not one_machine and (warehouse.startswith("file:") or "://" not in warehouse):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; the table warehouse may be local to one machine")
        base = f"{warehouse.rstrip('/')}/_bankpulse"
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/bankpulse/{job}/{uuid.uuid4().hex}"


@dataclass
class Superseded:
    """Folders written in this run that newer ones replace; all but the ``keep`` newest of a name are removed."""

    spark: SparkSession
    keep: int
    _written: dict[str, list[str]] = field(default_factory=dict)

    def add(self, name: str, folder: str) -> None:
        """Note a folder that the caller has just written in full."""
        written = self._written.setdefault(name, [])
        if folder not in written:
            written.append(folder)
        while len(written) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
