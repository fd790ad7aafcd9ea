"""Writers for reports and tables.

Results are written as numbered versions (``version=N``) below their folder
and never overwritten in place. Versions that outlive their use are removed
only where a job asks for it, and only those the running process saved. Spark's file committer writes ``_SUCCESS``
only after every file is in place, so a version either carries that marker
(fully saved) or is ignored; the newest complete version is the result. A
report is one record saved this way.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Version folders that this process wrote; no others are ever removed.
_written_here: set[str] = set()


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_saved(spark: SparkSession, path: str) -> bool:
    """True when a complete write (its ``_SUCCESS`` marker) exists at ``path``."""
    fs, hpath = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total length of the files under ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths``: their names, lengths and modification
    times. It changes when a file is added, replaced or removed."""
    found = []
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def save_report(spark: SparkSession, report: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Save a one-record report as a new version under ``path`` (Parquet or JSON)."""
    return write_version(spark, report, path, one_file=True, fmt=fmt)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: T.StructType | None = None) -> DataFrame:
    """The newest complete save of the report at ``path``. JSON reports are read
    with ``schema`` so that they come back with the types they were saved with."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no complete report under {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(latest)


def report_saved(spark: SparkSession, path: str) -> bool:
    return latest_version(spark, path) is not None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", fmt: str = "parquet", rebalance: bool = True) -> None:
    """Write ``df`` as a Parquet table; partitioned writes are rebalanced first
    so that one large partition value is split over several tasks and files.
    Without ``rebalance`` every task writes one file per value it holds, which
    suits columns of very few values and saves the shuffle."""
    writer_df = df
    if partition_by and rebalance:
        writer_df = df.hint("rebalance", *partition_by)
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def numbered_dirs(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, str]]:
    """``(N, folder)`` of every ``<prefix>=N`` folder directly under ``path``, by N."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            found.append((int(name.split("=", 1)[1]), f"{path.rstrip('/')}/{name}"))
    return sorted(found)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers ``N`` of the complete ``version=N`` folders under ``path``."""
    return [n for n, p in numbered_dirs(spark, path, "version") if is_saved(spark, p)]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version under ``path``, or None. Versions
    are checked from the newest down, so the cost does not grow with history."""
    for _, folder in reversed(numbered_dirs(spark, path, "version")):
        if is_saved(spark, folder):
            return folder
    return None


def write_version(spark: SparkSession, df: DataFrame, path: str,
                  partition_by: list[str] | None = None, one_file: bool = False,
                  fmt: str = "parquet", rebalance: bool = True, keep: int | None = None) -> str:
    """Write ``df`` as a new ``version=N`` folder under ``path`` and return it.

    An interrupted write leaves a folder without its ``_SUCCESS`` marker, which
    readers skip, and the next write takes a higher number.

    With ``keep``, only the ``keep`` newest complete versions stay once the new
    one is complete, and a failed write takes its remains with it. Versions
    saved by other processes stay in any case.
    """
    taken = numbered_dirs(spark, path, "version")
    target = f"{path.rstrip('/')}/version={(taken[-1][0] + 1) if taken else 1}"
    try:
        write_table(df.coalesce(1) if one_file else df, target, partition_by=partition_by,
                    mode="errorifexists", fmt=fmt, rebalance=rebalance)
    except AnalysisException:
        # Raised before the first file is written, also when another writer took the number.
        raise
    except Exception:
        if keep is not None:
            _remove(spark, target)
        raise
    _written_here.add(target)
    if keep is not None:
        for n in committed_versions(spark, path)[:-keep]:
            outdated = f"{path.rstrip('/')}/version={n}"
            if outdated in _written_here:
                _remove(spark, outdated)
                _written_here.discard(outdated)
    return target


def _remove(spark: SparkSession, folder: str) -> None:
    fs, hpath = _fs_and_path(spark, folder)
    fs.delete(hpath, True)


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first complete ``attempt=*`` folder inside ``folder``, or None."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())
    for name in names:
        if name.startswith("attempt=") and is_saved(spark, f"{folder}/{name}"):
            return f"{folder}/{name}"
    return None


def committed_attempts(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """For every ``<prefix>=N`` folder under ``path``, its first complete attempt."""
    found = (committed_attempt(spark, folder) for _, folder in numbered_dirs(spark, path, prefix))
    return [p for p in found if p is not None]


def save_model(spark: SparkSession, model, path: str) -> str:
    """Save a fitted MLlib model as a new ``version=N`` folder under ``path``."""
    taken = numbered_dirs(spark, path, "version")
    target = f"{path.rstrip('/')}/version={(taken[-1][0] + 1) if taken else 1}"
    model.save(target)
    return target
