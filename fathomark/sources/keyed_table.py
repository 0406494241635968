"""A Parquet table with atomic upserts, for jobs that must be safe to stop and rerun.

An upsert writes only the changed rows to a new directory, then commits a JSON manifest listing the
table's data directories. Readers load the latest manifest and take the latest row per key, so they
never see a partial upsert. Concurrent writers are not supported. After each commit, the writer
deletes its own files that no retained version references; files from earlier runs are never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from fathomark.operators.skew import spread_join
from fathomark.sources import files
from fathomark.sources.workspace import literal_table, materialize

# Compaction merges this many directories of one generation into one of the next. After n upserts,
# the table has O(log n) directories and each row has been rewritten O(log n) times.
_FOLDERS_PER_GENERATION = 8
# Key range IDs are taken modulo this value, which bounds the partition count for any set of keys.
_MAX_RANGES = 256


class KeyedTable:
    """A table at `path` with the given `schema` and primary key columns `keys`.

    `key_range` is a SQL expression that maps keys to a range ID, such as a week number. Data is
    partitioned by range so that lookups can prune partitions. The last `kept_versions` versions
    are retained for readers of older snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        key_range: str | None = None,
        kept_versions: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self._has_ranges = key_range is not None
        self._range = expr(f"int(pmod({key_range or 0}, {_MAX_RANGES}))")
        self._own = files.CreatedPathTracker(spark)
        self._in_use: deque[list[str]] = deque(maxlen=kept_versions)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._state()["version"] > 0

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the given streaming micro-batch has already been committed."""
        return batch_no <= self._state()["batch_no"]

    def read(
        self, only: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to `only` on a subset of the key columns.

        Those columns must determine the `key_range`. `where` is an additional predicate pushed down
        to the scan. If it matches a row, it must also match all later versions of that row.
        """
        rows = self._newest(self._state()["folders"], only, where)
        return rows.filter("NOT _deleted").drop("_deleted", "_version")

    def receipts(self) -> DataFrame | None:
        """Return the receipts (records of processed input) of all upserts, or None if none exist."""
        paths = [f"{self.path}/{name}" for name in self._state()["receipts"]]
        return self.spark.read.parquet(*paths) if paths else None

    def upsert(
        self,
        rows: DataFrame,
        *,
        delete: DataFrame | None = None,
        receipt: DataFrame | None = None,
        batch_no: int | None = None,
    ) -> None:
        """Atomically upsert `rows` and delete the keys in `delete`.

        An optional `receipt` or `batch_no` records the processed input in the same commit.
        """
        manifest = self._state()
        manifest["version"] += 1
        changes = rows.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones = delete.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(manifest["version"]))
        new_dir = self._write(changes.to(StructType.fromDDL(self._stored_schema)))
        manifest["folders"] = self._combine(
            [*manifest["folders"], {"name": new_dir, "generation": 0}]
        )
        if receipt is not None:
            manifest["receipts"].append(f"receipts/{uuid.uuid4().hex}")
            receipt.write.parquet(f"{self.path}/{manifest['receipts'][-1]}")
        if batch_no is not None:
            manifest["batch_no"] = batch_no
        manifest_path = f"{self.path}/versions/{manifest['version']:012d}.json"
        content = json.dumps(manifest).encode()
        self._own.make(
            manifest_path, partial(files.publish_bytes, self.spark, content=content)
        )
        self._in_use.append([manifest_path, *self._paths(manifest["folders"])])
        self._own.remove_all_but(
            path for version_paths in self._in_use for path in version_paths
        )

    def accumulate(
        self, rows: DataFrame, agg_exprs: Sequence[Column], **upsert_kwargs
    ) -> None:
        """Aggregate `rows` with any matching stored rows using `agg_exprs`, and upsert the result.

        `upsert_kwargs` (`receipt` or `batch_no`) are passed to `upsert`.
        """
        if self.exists():
            rows = materialize(rows)
            existing_rows = self.read(only=rows.select(*self.keys))
            rows = existing_rows.unionByName(rows).groupBy(*self.keys).agg(*agg_exprs)
        self.upsert(rows, **upsert_kwargs)

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, _deleted boolean, _version bigint"

    def _state(self) -> dict:
        manifest_path = files.find_last_matching_path(
            self.spark, f"{self.path}/versions/*.json"
        )
        if manifest_path is None:
            return {"version": 0, "batch_no": -1, "folders": [], "receipts": []}
        return json.loads(files.read_bytes(self.spark, manifest_path))

    def _paths(self, data_dirs: list[dict]) -> list[str]:
        return [f"{self.path}/{data_dir['name']}" for data_dir in data_dirs]

    def _write(self, rows: DataFrame) -> str:
        name = f"rows/_folder={uuid.uuid4().hex}"
        rows = rows.withColumn("_range", self._range)
        if self._has_ranges:
            # Unlike a plain repartition, rebalance splits a skewed range across multiple tasks.
            rows = rows.hint("rebalance", "_range")
        self._own.make(f"{self.path}/{name}", rows.write.partitionBy("_range").parquet)
        return name

    def _newest(
        self,
        data_dirs: list[dict],
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        if not data_dirs:
            return literal_table(self.spark, [], self._stored_schema)
        reader = self.spark.read.schema(
            f"{self._stored_schema}, _folder string, _range int"
        )
        rows = reader.option("basePath", f"{self.path}/rows").parquet(
            *self._paths(data_dirs)
        )
        columns = rows.drop("_folder", "_range").columns
        if where is not None:
            rows = rows.filter(where | col("_deleted"))
        if only is not None:
            range_counts = dict(only.groupBy(self._range).count().collect())
            rows = rows.filter(col("_range").isin(*range_counts))
            rows = spread_join(
                rows, only, only.columns, "semi", lookup_rows=sum(range_counts.values())
            )
        if len(data_dirs) > 1:
            values = struct(*(name for name in columns if name not in self.keys))
            latest_row = max_by(values, "_version").alias("_row")
            rows = rows.groupBy(*self.keys).agg(latest_row).select(*self.keys, "_row.*")
        return rows.select(*columns)

    def _combine(self, data_dirs: list[dict]) -> list[dict]:
        older = data_dirs[:-_FOLDERS_PER_GENERATION]
        latest = data_dirs[-_FOLDERS_PER_GENERATION:]
        generation = latest[0]["generation"]
        if (
            len(latest) < _FOLDERS_PER_GENERATION
            or latest[-1]["generation"] != generation
        ):
            return data_dirs
        # Tombstones are needed only while an older directory may still contain the deleted keys.
        rows = (
            self._newest(latest)
            if older
            else self._newest(latest).filter("NOT _deleted")
        )
        return self._combine(
            [*older, {"name": self._write(rows), "generation": generation + 1}]
        )
