"""Hadoop FileSystem helpers so file moves work on any cluster storage, not only local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder that holds files or sub-folders of any layout."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the write of the dataset at ``path`` was finished."""
    return exists(spark, f"{path}/_SUCCESS")


def move_single_part(spark: SparkSession, written_folder: str, target_folder: str,
                     file_name: str, part_suffix: str) -> str:
    """Move the one ``part-*`` file of ``written_folder`` to ``target_folder/file_name``.

    ``written_folder`` must be a folder this run wrote itself; it is removed
    afterwards. An existing ``target_folder/file_name`` is replaced, other files
    in ``target_folder`` are left alone.
    """
    fs, src_dir, jvm = _fs_and_path(spark, written_folder)
    Path = jvm.org.apache.hadoop.fs.Path
    parts = [st.getPath() for st in fs.listStatus(src_dir)
             if st.getPath().getName().startswith("part-")
             and st.getPath().getName().endswith(part_suffix)]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {written_folder}, found {len(parts)}")
    target_dir = Path(target_folder)
    fs.mkdirs(target_dir)
    target = Path(target_dir, file_name)
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(parts[0], target):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    fs.delete(src_dir, True)
    return str(target.toString())


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders of ``folder`` (full paths), sorted; empty when it does not exist."""
    fs, hpath, _ = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().toString()) for st in fs.listStatus(hpath) if st.isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created earlier in the same run (scratch data)."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a folder this job wrote (for example to deliver it into a
    watched landing folder); the target's parent is created when missing."""
    fs, src, jvm = _fs_and_path(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")
