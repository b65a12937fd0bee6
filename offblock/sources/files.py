"""Utilities for listing paths and handling small files on any file system Spark can access.

Intended for metadata only: file names, sizes, header lines and short JSON records.
"""

import hashlib
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from posixpath import basename, join

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate data that must survive executor loss.

    The setting is required on a cluster. In local mode it defaults to a folder in the warehouse
    directory.
    """
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return join(spark.conf.get("spark.sql.warehouse.dir"), "intermediate")


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder so Spark can truncate lineage."""
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)


def new_folder_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Generate a unique path under `parent`, which defaults to the shared folder."""
    return join(parent or get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary path from `new_folder_path` and delete it recursively on exit."""
    path = new_folder_path(spark, purpose, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return resolve_hadoop_path(spark, first)[1].equals(
        resolve_hadoop_path(spark, second)[1]
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark treats as hidden, or [] if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash each file's relative path, size and modification time. Return None if the path is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None

    def iter_file_stats(status, relative_path: str) -> Iterator[tuple[str, int, int]]:
        if status.isFile():
            yield relative_path, status.getLen(), status.getModificationTime()
            return
        for entry in fs.listStatus(status.getPath()):
            if not (entry_name := entry.getPath().getName()).startswith("."):
                yield from iter_file_stats(entry, join(relative_path, entry_name))

    return hashlib.sha256(
        repr(sorted(iter_file_stats(fs.getFileStatus(hadoop_path), ""))).encode()
    ).hexdigest()


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to a path that does not exist yet."""
    (source_fs, source_path), (target_fs, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if all(local_paths := [_local_path(source_path), _local_path(target_path)]):
        # Without its native library, Hadoop spawns a process for every local file it creates.
        shutil.copytree(*local_paths)
        return
    copy = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").copy
    copy(source_fs, source_path, target_fs, target_path, False, source_fs.getConf())


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a folder within a file system. The target must not exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(f"Cannot move {source} to {target}, which exists")
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read a file's first line, stripping any byte order mark. Return an empty string for an empty file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream_reader = _get_jvm_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    with closing(
        _get_jvm_class(spark, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        return (reader.readLine() or "").removeprefix("\ufeff")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, so a crash leaves either the old or the new contents."""
    if not replace_file(spark, _write_temp_file(spark, path, text).toString(), path):
        raise OSError(f"Could not write {path}")


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file if it does not exist. Exactly one concurrent writer succeeds.

    This holds on local and network file systems and on HDFS, but not on stores that rename by copying.
    """
    # Resolve through any mount table, since rename semantics depend on the underlying file system.
    temp_path = resolve_hadoop_path(spark, path)[0].resolvePath(
        _write_temp_file(spark, path, text)
    )
    fs, hadoop_path = resolve_hadoop_path(
        spark, join(temp_path.getParent().toString(), basename(path))
    )
    try:
        if not _local_path(hadoop_path):
            return fs.rename(temp_path, hadoop_path)
        # Use a hard link, because a local rename would overwrite an existing file.
        os.link(_local_path(temp_path), _local_path(hadoop_path))
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(temp_path, False)


def replace_file(spark: SparkSession, source: str, target: str) -> bool:
    """Atomically move `source` over `target`. Return False and change nothing if `source` is missing."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    try:
        if local_source := _local_path(source_path):
            os.replace(local_source, _local_path(target_path))
        else:
            rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
            options = spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_class = _get_jvm_class(
                spark, "org.apache.hadoop.fs.FileContext"
            )
            file_context_class.getFileContext(target_path.toUri(), fs.getConf()).rename(
                source_path, target_path, options
            )
    except (FileNotFoundError, Py4JJavaError):
        if fs.exists(source_path):
            raise
        return False
    return True


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a path or URI."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() == "file":
        # Bypass local checksum files, which would make a file unreadable after a manual edit.
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)


def _write_temp_file(spark: SparkSession, path: str, text: str):
    """Write a hidden temporary file in the same folder as `path` and return its Hadoop path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode("utf-8"))
    return temp_path


def _local_path(hadoop_path) -> str | None:
    uri = hadoop_path.toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
