"""A folder of table versions published by atomic commit records.

Parquet cannot update rows in place, and a batch changes two tables at once
(enrollment and its audit log), so a batch writes every new file under a
fresh, never-reused folder and then publishes one small commit record that
names the files making up each table. Readers only follow the latest record:
a batch stopped half-way leaves unreferenced folders and no visible change,
and a rerun of a committed batch id finds it recorded and changes nothing.

Layout under ``root``::

    data/<table>/<batch>-<attempt>/   parquet written by one attempt of a batch
    commits/<n>.json                  the record of the n-th published batch

A table is either replaced by a new snapshot or extended by an appended
part. Its first state is the raw extract the store was seeded from.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deanery.session import shared_dir
from deanery.sources.tables import SCHEMAS, table_path


def _numbered(batch_id: str) -> tuple[str, int]:
    """``name@n`` as (name, n); any other batch id stands for itself."""
    name, at, number = batch_id.rpartition("@")
    return (name, int(number)) if at else (batch_id, 0)


class TableStore:
    """Versioned tables under ``root``, seeded from the raw extracts in ``source``."""

    def __init__(self, spark: SparkSession, root: str, source: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = source
        self._latest: tuple[int, dict] = (0, {"state": {}, "info": {}, "done": {}})

    # -- commit records -------------------------------------------------
    def _file(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _numbers(self) -> list[int]:
        fs, folder = self._file("commits")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), reverse=True)

    def _head(self) -> dict:
        """The latest complete record. Older ones are not read, and none is read twice."""
        for number in self._numbers():
            if number == self._latest[0]:
                break
            text = self.spark.read.text(f"{self.root}/commits/{number}.json", wholetext=True).first()
            try:
                self._latest = (number, json.loads(text[0] if text else ""))
                break
            except json.JSONDecodeError:  # its writer was stopped
                continue
        return self._latest[1]

    def info(self) -> dict:
        """The ``info`` of the latest published record (counters a job keeps between batches)."""
        return self._head()["info"]

    def committed(self, batch_id: str) -> bool:
        """Whether ``batch_id`` was published. Batches ``name@n`` are published in the order of n."""
        name, number = _numbered(batch_id)
        return self._head()["done"].get(name, -1) >= number

    # -- reads ------------------------------------------------------------
    def paths(self, name: str) -> list[str]:
        state = self._head()["state"]
        if name in state:
            return state[name]
        if self.source is not None and name in SCHEMAS:
            return [table_path(self.source, name)]
        return []

    def tables(self) -> list[str]:
        """The names of all published tables."""
        return list(self._head()["state"])

    def has(self, name: str) -> bool:
        return bool(self.paths(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current committed version of a table."""
        schema = schema or SCHEMAS.get(name)
        paths = self.paths(name)
        if not paths:
            if schema is None:
                raise KeyError(name)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # -- writes -----------------------------------------------------------
    def stage(self, batch_id: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a fresh folder for this attempt; nothing is visible until ``publish``."""
        path = f"{self.root}/data/{name}/{batch_id}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, batch_id: str, replace: dict[str, str] | None = None,
                append: dict[str, str | list[str]] | None = None, info: dict | None = None) -> None:
        """Atomically make staged folders the new version of their tables.

        The record is one file, created only if no other has its number, so of two writers that
        publish at once one fails. An incomplete record that a stopped writer left is passed over.
        """
        head = self._head()
        state = dict(head["state"])
        for name, path in (replace or {}).items():
            state[name] = [path]
        for name, paths in (append or {}).items():
            state[name] = (state.get(name) or self.paths(name)) + ([paths] if isinstance(paths, str) else paths)
        name, number = _numbered(batch_id)
        record = {"state": state, "info": info or {}, "done": {**head["done"], name: number}}
        fs, path = self._file(f"commits/{max(self._numbers(), default=0) + 1}.json")
        out = fs.create(path, False)
        out.write(bytearray(json.dumps(record).encode()))
        out.close()


def input_version(spark: SparkSession, source: str) -> str:
    """A digest of the paths, sizes and modification times of all files under ``source``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    seen = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{seen[0]}-{seen[1]}"


def store_for(spark: SparkSession, job: str, source: str, follows: bool = False) -> TableStore:
    """The store a job keeps under the shared checkpoint folder for one source folder.

    A batch job's store belongs to the files as they are now: running it again changes nothing, and
    changed files are processed afresh. A stream (``follows``) keeps one store while its source grows.
    """
    name = source.rstrip("/") + ("" if follows else f"#{input_version(spark, source)}")
    key = uuid.uuid5(uuid.NAMESPACE_URL, name).hex[:16]
    return TableStore(spark, f"{shared_dir(spark)}/deanery-tables/{job}/{key}", source)
