"""Tables that change together: a version is one small file that lists the Parquet folders of every table.

Writers first store new folders and then publish the file, in one atomic step.  Readers
therefore see all tables of one version or of the one before, whatever happens in between, and a
folder that an earlier version lists is never rewritten.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# The parts of every table.  Names that begin with an underscore are no tables but notes of the writers.
Tables = dict[str, list[str]]

FOLDER, SUFFIX = "_versions", ".json"
# Holdings are mostly text, which takes two fifths less room with this codec than with Spark's default.
COMPRESSION = "zstd"


def _file(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def newest(spark: SparkSession, root: str) -> tuple[int, Tables]:
    """The number of the newest version and its tables; 0 and none if nothing is published."""
    folder, files = _file(spark, f"{root}/{FOLDER}")
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    number = max((int(n.removesuffix(SUFFIX)) for n in names if n.removesuffix(SUFFIX).isdigit()), default=0)
    if not number:
        return 0, {}
    path, files = _file(spark, f"{root}/{FOLDER}/{number:012d}{SUFFIX}")
    stream = files.open(path)
    try:
        return number, json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, tables: Tables, after: int) -> bool:
    """Makes ``tables`` the version that follows number ``after``; False if another writer was faster.

    The file appears under its name complete or not at all: by a hard link on a local disk, elsewhere by a rename,
    which must refuse an existing target, as HDFS does.
    """
    draft, files = _file(spark, f"{root}/{FOLDER}/.{uuid.uuid4().hex}")
    final, _ = _file(spark, f"{root}/{FOLDER}/{after + 1:012d}{SUFFIX}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(tables, indent=1).encode("utf-8")))
    stream.close()
    if files.getUri().getScheme() != "file":
        return not files.exists(final) and files.rename(draft, final)
    try:
        os.link(draft.toUri().getPath(), final.toUri().getPath())
    except FileExistsError:
        return False
    finally:
        files.delete(draft, False)
    return True


def update(spark: SparkSession, root: str, change: Callable[[Tables], Tables | None]) -> int:
    """Publishes what ``change`` makes of the newest tables; returns the number of the version then in force.

    If another writer publishes first, ``change`` is applied again, to that version.  None changes nothing.
    """
    while True:
        number, tables = newest(spark, root)
        changed = change(tables)
        if changed is None:
            return number
        if publish(spark, root, changed, number):
            return number + 1


def new_part(name: str) -> str:
    """An unused folder for rows of table ``name``, relative to the root."""
    return f"{name}/{uuid.uuid4().hex}"


def partitions(spark: SparkSession, root: str, part: str) -> list[str]:
    """The partition folders of a part, each as a part of its own."""
    folder, files = _file(spark, f"{root}/{part}")
    names = [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()]
    return sorted(f"{part}/{n}" for n in names if "=" in n)


def store(rows: DataFrame, root: str, name: str) -> str:
    """Writes the rows to a new folder; the path to be listed for table ``name``."""
    part = new_part(name)
    rows.write.parquet(f"{root}/{part}", compression=COMPRESSION)
    return part


def load(spark: SparkSession, root: str, parts: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{root}/{p}" for p in parts])


def snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the newest version; they stay those of that version when others follow."""
    return {name: load(spark, root, parts) for name, parts in newest(spark, root)[1].items() if not name.startswith("_")}
