"""Versioned warehouse storage on plain Parquet.

Plain Parquet has no transactions, so a warehouse folder holds immutable
versions. A load writes every table of a new version, audits it, and only then
publishes it by creating a marker file named after a growing sequence number.
A load claims the number that follows the last one it saw when it began, so of
two loads from the same base only the first can publish.
Readers open the version of the highest marker. A failed or stopped load
leaves an unpublished folder behind that no reader ever opens, and the
previous version stays readable. Facts are partitioned by calendar year so
reports on one year read one folder.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from innsight.sources.schemas import DIMENSION_KEYS, FACTS, LINEAGE_SCHEMAS, WAREHOUSE_SCHEMAS

SEGMENTED = {**{f: WAREHOUSE_SCHEMAS[f] for f in FACTS}, **LINEAGE_SCHEMAS}

PUBLISHED = "_published"
BUCKET_ROWS = 1_000_000


class ConcurrentLoadError(RuntimeError):
    """Another load published first; this one has to start again from its version."""


class FileSystem:
    """The few file operations the publish protocol needs, through Hadoop's API
    so the same code works on local disks, HDFS and object stores."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(path))]

    def state(self, path: str) -> tuple:
        """Name, size and time of the files right under a path; changes with every delivery."""
        if not self.exists(path):
            return ()
        return tuple((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in self._fs.listStatus(self._path(path)))

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path), False).close()


class Warehouse:
    """A warehouse folder: immutable versions of the star schema.

    A version is a manifest naming, for each table, the folders that hold its
    rows. Dimensions are kept in buckets of neighbouring surrogate keys: a merge
    rewrites only those it touches, and the new version lists the others where
    they are. Keys are dense, so ``bucket_rows`` bounds a bucket's rows. Facts are
    append-only: each load adds a segment folder (partitioned by year) and the
    new version lists the old segments plus the new one. So an incremental run
    writes little more than its delta. Quarantine tables are written whole.
    """

    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS):
        self.spark = spark
        self.bucket_rows = bucket_rows
        self.root = root.rstrip("/")
        self._fs = FileSystem(spark, self.root)
        self._manifests: dict[str, dict[str, list[str]]] = {}
        self._loaded: dict[str, str | None] = {}

    # -- reading -----------------------------------------------------------
    def published_versions(self) -> list[tuple[int, str]]:
        out = []
        for name in self._fs.list_names(f"{self.root}/{PUBLISHED}"):
            seq, _, version = name.partition("-")
            if seq.isdigit() and version:
                out.append((int(seq), version))
        return sorted(out)

    def current_version(self) -> str | None:
        versions = self.published_versions()
        return versions[-1][1] if versions else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def manifest(self, version: str | None = None) -> dict[str, list[str]]:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published warehouse in {self.root}")
        if version not in self._manifests:
            rows = self.spark.read.json(f"{self.root}/{version}/_manifest").collect()
            out: dict[str, list[str]] = {}
            for r in sorted(rows, key=lambda r: (r["table"], r["part"])):
                out.setdefault(r["table"], []).append(r["path"])
            self._manifests[version] = out
            self._loaded[version] = rows[0].asDict().get("as_of") if rows else None
        return self._manifests[version]

    def loaded_until(self, version: str) -> str | None:
        """The point in time whose sources a version holds; None if it does not say."""
        self.manifest(version)
        return self._loaded[version]

    def table(self, name: str, version: str | None = None, with_year: bool = False) -> DataFrame:
        """One table of a version (the published one by default). Facts carry
        their ``year`` partition column only when asked for it."""
        return self.read(name, self.manifest(version).get(name, []), with_year)

    def read(self, name: str, rel_paths: list[str], with_year: bool = False) -> DataFrame:
        paths = [f"{self.root}/{p}" for p in rel_paths]
        if name in SEGMENTED:
            schema = T.StructType(SEGMENTED[name].fields + [
                T.StructField("segment", T.StringType()), T.StructField("year", T.IntegerType())])
            if not paths:
                df = self.spark.createDataFrame([], schema)
            else:
                base = f"{self.root}/segments/{name}"
                df = self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
            df = df.drop("segment")
            return df if with_year else df.drop("year")
        if not paths:
            if name in DIMENSION_KEYS:
                return self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
            raise FileNotFoundError(f"table {name} is not in the warehouse")
        return self.spark.read.parquet(*paths)

    def tables(self, version: str | None = None) -> dict[str, DataFrame]:
        return {name: self.table(name, version) for name in self.manifest(version)}

    # -- writing -----------------------------------------------------------
    def begin(self, base: str | None = None) -> "VersionWriter":
        """Starts a new version, optionally carrying the tables of ``base``."""
        carried = dict(self.manifest(base)) if base else {}
        return VersionWriter(self, f"v{uuid.uuid4().hex[:16]}", carried, self._last_sequence() + 1)

    def _last_sequence(self) -> int:
        """The highest number published or claimed so far; 0 if there is none."""
        names = self._fs.list_names(f"{self.root}/{PUBLISHED}")
        return max((int(n.partition("-")[0]) for n in names if n.partition("-")[0].isdigit()), default=0)

    def publish(self, version: str, sequence: int) -> None:
        """Makes ``version`` the one readers open.

        Creating the claim fails if another load took the number since this
        one began; then nothing is published.
        """
        try:
            self._fs.touch(f"{self.root}/{PUBLISHED}/{sequence:012d}")
        except Py4JJavaError as error:
            raise ConcurrentLoadError(f"another load published to {self.root} in the meantime") from error
        self._fs.touch(f"{self.root}/{PUBLISHED}/{sequence:012d}-{version}")


class VersionWriter:
    """Collects the tables of one unpublished version."""

    def __init__(self, warehouse: Warehouse, version: str, carried: dict[str, list[str]], sequence: int):
        self.warehouse = warehouse
        self.sequence = sequence
        self.version = version
        self.as_of: str | None = None
        self.paths = {k: list(v) for k, v in carried.items()}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``name`` whole for this version and returns it read back."""
        rel = f"{self.version}/{name}"
        df.write.mode("overwrite").parquet(f"{self.warehouse.root}/{rel}")
        self.paths[name] = [rel]
        return self.warehouse.spark.read.parquet(f"{self.warehouse.root}/{rel}")

    def replace_buckets(self, name: str, df: DataFrame) -> DataFrame:
        """Writes a dimension whole, in buckets of its surrogate key, and returns it read back."""
        self.paths[name] = []
        return self._write_buckets(name, df)

    def merge(self, name: str, changes: DataFrame) -> DataFrame:
        """Puts the rows of ``changes`` in place of those with equal surrogate keys, or adds them.

        Only the buckets that hold such a row are read and written. Their
        numbers reach the driver, as the manifest names each bucket.
        """
        key = DIMENSION_KEYS[name]
        touched = {f"bucket={r[0]}" for r in changes.select(self._bucket(key)).distinct().collect()}
        old = [p for p in self.paths.get(name, []) if p.rsplit("/", 1)[-1] in touched]
        self.paths[name] = [p for p in self.paths.get(name, []) if p not in old]
        if touched:
            kept = self.warehouse.read(name, old).join(changes.select(key), key, "left_anti")
            self._write_buckets(name, kept.unionByName(changes))
        return self.table(name)

    def _bucket(self, key: str) -> Column:
        return F.floor((F.col(key) - 1) / self.warehouse.bucket_rows).alias("bucket")

    def _write_buckets(self, name: str, df: DataFrame) -> DataFrame:
        rel = f"{self.version}/{name}"
        bucketed = df.select("*", self._bucket(DIMENSION_KEYS[name])).repartition("bucket")
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.warehouse.root}/{rel}")
        written = self.warehouse._fs.list_names(f"{self.warehouse.root}/{rel}")
        self.paths[name] += [f"{rel}/{bucket}" for bucket in sorted(written) if bucket.startswith("bucket=")]
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> int:
        """Adds the rows of ``df`` to fact ``name`` as a new segment; returns
        the number of rows written (counted while writing)."""
        seg = f"segments/{name}/segment={self.version}"
        self.last_segment = getattr(self, "last_segment", {})
        self.last_segment[name] = seg
        obs = Observation(f"append_{name}_{self.version}")
        year = (F.col("date_key") / F.lit(10000)).cast("int")
        counted = df.withColumn("year", year).observe(obs, F.count(F.lit(1)).alias("rows"))
        (counted.sortWithinPartitions("year", "date_key")
            .write.mode("overwrite").partitionBy("year").parquet(f"{self.warehouse.root}/{seg}"))
        rows = int(obs.get["rows"])
        self.paths.setdefault(name, [])
        if rows:
            self.paths[name].append(seg)
        return rows

    def leave_out_year(self, name: str, year: int) -> None:
        """Drops one year of fact ``name`` from this version; the files of all years stay where they are."""
        paths = []
        for path in self.paths.get(name, []):
            years = [path] if "/year=" in path else [f"{path}/{y}" for y in sorted(self.warehouse._fs.list_names(f"{self.warehouse.root}/{path}")) if y.startswith("year=")]
            paths += [p for p in years if not p.endswith(f"/year={year}")] if any(p.endswith(f"/year={year}") for p in years) else [path]
        self.paths[name] = paths

    def segment(self, name: str) -> DataFrame:
        """The rows the last :meth:`append` of ``name`` wrote."""
        return self.warehouse.read(name, [self.last_segment[name]])

    def table(self, name: str) -> DataFrame:
        """A table of this version before it is published."""
        return self.warehouse.read(name, self.paths.get(name, []))

    def commit(self) -> None:
        """Writes the manifest of this version (publishing is separate)."""
        rows = [(t, i, p, self.as_of) for t, ps in sorted(self.paths.items()) for i, p in enumerate(ps)]
        schema = "table string, part int, path string, as_of string"
        self.warehouse.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").json(
            f"{self.warehouse.root}/{self.version}/_manifest")
        self.warehouse._manifests.pop(self.version, None)

    def publish(self) -> None:
        self.commit()
        self.warehouse.publish(self.version, self.sequence)
