"""Where jobs write their tables and cut lineage.

Every written table goes below the folder the cluster names in
``spark.checkpoint.dir`` (a folder all executors share). Jobs never pick a
machine-local folder themselves.
"""

from __future__ import annotations

import datetime as _dt
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

PROJECT_FOLDER = "bugscope"
_scratch_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        # SparkContext appends its own unique child folder; write beside it.
        return found.rstrip("/").rsplit("/", 1)[0]
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor "
        "can read and write")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job's output tables."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{PROJECT_FOLDER}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that stays the same across runs (stream state, saved models)."""
    return "/".join([shared_dir(spark), PROJECT_FOLDER, *parts])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist yet) and return
    it read back.

    Reading back cuts the lineage, so later steps start from the stored rows
    instead of recomputing the plan. Existing data is never replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def scratch_table(df: DataFrame, job: str) -> DataFrame:
    """Store an intermediate result in the shared folder and return it read back.

    Steps that use it several times start from the stored rows, also after an
    executor is lost. The files are deleted by ``drop_scratch`` or when the application ends.
    """
    path = new_run_dir(df.sparkSession, f"scratch/{job}")
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    fs, jpath = _fs_and_path(df.sparkSession, path)
    fs.deleteOnExit(jpath)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_paths[stored] = path
    return stored


def drop_scratch(*tables: DataFrame) -> None:
    """Delete the files of tables from ``scratch_table`` that nothing reads any more."""
    for table in tables:
        fs, jpath = _fs_and_path(table.sparkSession, _scratch_paths.pop(table))
        fs.delete(jpath, True)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to flag a completed write)."""
    fs, jpath = _fs_and_path(spark, path)
    fs.create(jpath, True).close()


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a table's files (names, sizes, modification times)."""
    import hashlib

    fs, jpath = _fs_and_path(spark, path)
    it = fs.listFiles(jpath, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


COMPLETE_MARK = "_COMPLETE"


def new_attempt(path: str) -> str:
    """A fresh attempt folder below ``path``; attempts are never overwritten."""
    return f"{path}/attempt-{uuid.uuid4().hex}"


def complete_attempts(spark: SparkSession, path: str) -> list[str]:
    """Attempt folders below ``path`` that were marked complete, in name order."""
    return [f"{path}/{name}" for name in list_children(spark, path)
            if name.startswith("attempt-") and path_exists(spark, f"{path}/{name}/{COMPLETE_MARK}")]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder, computing it once.

    A reliable checkpoint recomputes its input when it writes, unless the
    input is cached; caching it for the duration of the checkpoint avoids
    running the plan twice.
    """
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored
