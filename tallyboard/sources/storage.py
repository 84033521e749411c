"""Where jobs keep their tables, and a versioned snapshot table for upserts.

Jobs never use a machine-local temporary folder: intermediate and persistent
tables live under the shared folder the cluster names in ``spark.checkpoint.dir``
unless the caller passes an explicit location.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints (``spark.checkpoint.dir``).

    On a cluster the setting is required.  A ``local`` master runs every task
    in one JVM on one machine, so when nothing is configured there a fresh
    folder is created and set as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyboard-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A fresh folder for one run of a job (never reused, never deleted here)."""
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/tallyboard/{name}/{uuid.uuid4().hex}"


def input_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder in which a job keeps what it knows about one input from run to run."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tallyboard/{name}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small file; used as a commit marker."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
    )
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class SnapshotTable:
    """A Parquet table replaced atomically by writing numbered versions.

    Version ``n`` lives in ``<path>/v=<n>.<token>`` and counts only once its
    data is committed and its ``_schema.json`` marker, written last, exists.
    Nothing is ever overwritten or deleted: a run that dies half-way leaves an
    uncommitted folder that readers ignore, so readers never see a half-written
    table and a rerun gives the same table.
    """

    _VERSION = re.compile(r"^v=(\d+)\.[0-9a-f]+$")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _dirs(self) -> list[tuple[int, str]]:
        out = []
        for name in list_dirs(self.spark, self.path):
            m = self._VERSION.match(name)
            if m:
                out.append((int(m.group(1)), f"{self.path}/{name}"))
        return out

    def committed(self) -> list[tuple[int, str]]:
        return sorted((n, d) for n, d in self._dirs() if path_exists(self.spark, f"{d}/_schema.json"))

    def latest(self) -> int | None:
        c = self.committed()
        return c[-1][0] if c else None

    def read(self, version: int | None = None) -> DataFrame | None:
        c = self.committed()
        if version is not None:
            c = [x for x in c if x[0] == version]
        if not c:
            return None
        path = c[-1][1]
        schema = T.StructType.fromJson(json.loads(read_marker(self.spark, f"{path}/_schema.json")))
        # An explicit schema keeps partition columns at their written type.
        return self.spark.read.schema(schema).parquet(path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None, version: int | None = None) -> DataFrame:
        """Write ``df`` as version ``version`` (default: one past any seen)."""
        n = version if version is not None else max([v for v, _ in self._dirs()], default=0) + 1
        path = f"{self.path}/v={n:010d}.{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        write_marker(self.spark, f"{path}/_schema.json", df.schema.json())
        # The folder just written, as another run may have taken the same number.
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)


class KeyedTable:
    """A table whose rows are grouped by one key, each key's rows replaceable
    atomically without rewriting the others.

    ``replace`` writes the new rows of some keys into a fresh folder
    (partitioned by key), then commits a new manifest that maps every key to
    the folder holding its current rows.  The manifest is one small file per
    commit; readers take the newest one, so a replacement is all-or-nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def _manifests(self) -> list[int]:
        return sorted(int(n[2:-5]) for n in list_files(self.spark, f"{self.path}/_manifests")
                      if n.startswith("m=") and n.endswith(".json"))

    def manifest(self) -> dict:
        found = self._manifests()
        if not found:
            return {"keys": {}, "schema": None, "applied": {}}
        return json.loads(read_marker(self.spark, f"{self.path}/_manifests/m={found[-1]:010d}.json"))

    def replace(self, df: DataFrame, keys: list[str], applied: dict | None = None) -> None:
        """Make ``df`` the rows of ``keys`` (a key without rows is removed)."""
        run = f"{self.path}/runs/{uuid.uuid4().hex}"
        df.withColumn("_k", df[self.key].cast("string")).write.partitionBy("_k").parquet(run)
        present = {n[3:] for n in list_dirs(self.spark, run) if n.startswith("_k=")}
        m = self.manifest()
        for k in keys:
            if str(k) in present:
                m["keys"][str(k)] = f"{run}/_k={k}"
            else:
                m["keys"].pop(str(k), None)
        m["schema"] = df.schema.json()
        m["applied"] = {**m.get("applied", {}), **(applied or {})}
        n = (self._manifests() or [0])[-1] + 1
        write_marker(self.spark, f"{self.path}/_manifests/m={n:010d}.json", json.dumps(m))

    def read(self) -> DataFrame | None:
        m = self.manifest()
        if m["schema"] is None:
            return None
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        paths = sorted(m["keys"].values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
