"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory. A small numbered manifest then lists the parts (directories
or files) that make up the table, and readers use the manifest with the highest version::

    orders/data/3f2a.../part-00000.parquet
    orders/_versions/0000000002.json

A job that fails before writing the manifest leaves the table unchanged, so it is safe to retry.
Files are never overwritten or deleted, so earlier versions stay readable.
"""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from itertools import takewhile
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from changeflow.functions.rows import empty_dataframe
from changeflow.session import TIMESTAMP_PRUNING_CONF, apply_conf_defaults
from changeflow.sources import files

Transform = Callable[[DataFrame], DataFrame]

MAX_PARTS = 24
LARGE_PART_BYTES = 2**30
# Above this many affected files, rewrite the whole table instead of listing individual files.
MAX_TOUCHED_FILES = 10_000
FILE_COLUMN = "_file"
_DATA_PREFIX = "data/"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this one opened it."""


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    Attributes:
        number: The commit sequence number; 0 is the empty table before the first commit.
        parts: The data files and directories, oldest first.
        schema: The table schema, in Spark's JSON format.
        partial_rows: Whether the rows are partial results that readers must combine.
        batch_id: The ID of the last micro-batch committed by a stream.
        batch_part: The directory that micro-batch was written to.
        notes: Small metadata values committed atomically with the data.
    """

    number: int = 0
    parts: Sequence[str] = ()
    schema: Mapping[str, Any] | None = None
    partial_rows: bool = False
    batch_id: int | None = None
    batch_part: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table handle that sees the snapshot it was opened at, plus its own commits.

    Args:
        spark: The Spark session.
        path: The table directory, which need not exist yet.
        schema: The table schema. Defaults to the stored schema, or that of the first write.
            Extra columns in written data are kept in the data files as an audit trail.
        partial_rows: Acknowledges that the rows are partial results that must be combined.
            Required to open such a table, so its rows cannot be mistaken for final results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partial_rows: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.version = Version(partial_rows=partial_rows)
        apply_conf_defaults(spark, TIMESTAMP_PRUNING_CONF)
        self.refresh()
        if self.version.partial_rows and not partial_rows:
            raise ValueError(
                f"{path} holds partial rows; read it as its streaming job's result"
            )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Whether ``path`` holds a versioned table."""
        return files.exists(spark, f"{path}/_versions")

    def start_from(self, locations: Sequence[str]) -> None:
        """Create the table as a shallow clone of existing Parquet paths, never modifying them."""
        if self.version.number:
            raise FileExistsError(f"there is a table at {self.path} already")
        self._commit([self._absolute(location) for location in locations])

    def refresh(self) -> None:
        """Load the latest version of the table."""
        latest_manifest = files.find_last_match(
            self.spark, f"{self.path}/_versions/*.json"
        )
        if latest_manifest:
            self.version = self._load(latest_manifest)
            self.schema = self.schema or self._stored_schema()
        elif files.find_last_match(self.spark, f"{self.path}/{{*.parquet,*=*}}"):
            # If this were treated as an empty table, the first commit would hide the existing data.
            raise ValueError(
                f"{self.path} holds plain Parquet files; make a working copy of them"
            )

    def read(self, number: int | None = None) -> DataFrame:
        """Read the current snapshot, or time travel to version ``number``."""
        version = (
            self.version if number is None else self._load(self._version_file(number))
        )
        return self._scan(version.parts, self.schema)

    def read_with_files(self) -> DataFrame:
        """Read the current snapshot with each row's source file path in ``FILE_COLUMN``."""
        file_path = col("_metadata.file_path") if self.version.parts else lit("")
        return self.read().withColumn(FILE_COLUMN, file_path)

    def read_last_part(self) -> DataFrame:
        """Read the most recently written part."""
        return self._scan(self.version.parts[-1:], self.schema)

    def locations(self) -> list[str]:
        """Return the paths of the data files and directories, for external readers."""
        return [self._location(part) for part in self.version.parts]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed."""
        return self.version.batch_id is not None and batch_id <= self.version.batch_id

    def append(
        self,
        df: DataFrame,
        skip_empty: bool = False,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the stored rows. ``skip_empty`` avoids an empty commit."""
        part = self._write(df)
        written_df = self._scan([part], df.schema)
        # take(1) stops at the first non-empty file, whereas isEmpty runs every task.
        if not skip_empty or written_df.select(lit(1)).take(1):
            self._commit([*self.version.parts, part], notes)
        return written_df

    def append_batch(
        self, df: DataFrame, batch_id: int, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Append a micro-batch idempotently and return its stored rows."""
        if not self.has_batch(batch_id):
            part = self._write(df)
            self._commit(
                [*self.version.parts, part], notes, batch_id=batch_id, batch_part=part
            )
        is_latest_batch = batch_id == self.version.batch_id
        return self._scan(
            [self.version.batch_part] if is_latest_batch else [], df.schema
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit a version that contains only ``df`` and return the stored rows."""
        self._commit([self._write(df)])
        return self._scan(self.version.parts, df.schema)

    def rewrite(self, affected: Transform, change: Transform) -> None:
        """Commit a copy-on-write update that rewrites only the affected files.

        Args:
            affected: Filters ``read_with_files`` to the rows to be updated or deleted.
            change: Transforms all rows of the affected files into their replacement rows.
        """
        affected_paths, unaffected_parts = self._split(affected)
        self._commit(
            [
                *unaffected_parts,
                self._write(change(self._scan(affected_paths, self.schema))),
            ]
        )

    def _split(self, affected: Transform) -> tuple[Sequence[str], list[str]]:
        """Return affected and unaffected paths, splitting only directories that contain both."""
        parts = self.version.parts
        if len(parts) <= 1 and all(
            files.is_file(self.spark, path) for path in self.locations()
        ):
            return parts, []
        affected_df = affected(self.read_with_files())
        file_rows = (
            affected_df.select(FILE_COLUMN).distinct().take(MAX_TOUCHED_FILES + 1)
        )
        if len(file_rows) > MAX_TOUCHED_FILES:
            return parts, []
        affected_files = {_normalize_path(uri) for (uri,) in file_rows}
        affected_dirs = set(map(posixpath.dirname, affected_files))
        unaffected_parts = []
        table_dir = self._absolute(self.path)
        for part in parts:
            location = f"{table_dir}/{part}" if part.startswith(_DATA_PREFIX) else part
            if location in affected_dirs:
                part_files = set(
                    map(_normalize_path, self._scan([part], self.schema).inputFiles())
                )
                unaffected_parts += sorted(
                    f"{part}/{posixpath.basename(file)}"
                    for file in part_files - affected_files
                )
            elif location not in affected_files:
                unaffected_parts.append(part)
        return sorted(affected_files), unaffected_parts

    def compact(self, combine: Transform = lambda df: df) -> None:
        """Compact the newest parts into one using ``combine``, if there are over ``MAX_PARTS``.

        A part is included only once the newer parts together reach its size, so each row is
        rewritten a logarithmic number of times however long a stream runs. Large parts are never
        compacted unless they contain partial rows, whose count compaction reduces.
        """
        parts = self.version.parts
        if len(parts) <= MAX_PARTS:
            return
        managed_parts = takewhile(
            lambda part: part.startswith(_DATA_PREFIX), reversed(parts)
        )
        sizes = (
            files.size_in_bytes(self.spark, self._location(part))
            for part in managed_parts
        )
        size_limit = math.inf if self.version.partial_rows else LARGE_PART_BYTES
        sizes_newest_first = list(takewhile(lambda size: size < size_limit, sizes))
        if len(sizes_newest_first) <= MAX_PARTS:
            return
        eligible_indices = [
            i
            for i, size in enumerate(sizes_newest_first)
            if size <= sum(sizes_newest_first[:i])
        ]
        num_parts = max([1, *eligible_indices]) + 1
        compacted_df = combine(self._scan(parts[-num_parts:], self.schema))
        self._commit([*parts[:-num_parts], self._write(compacted_df)])

    def _stored_schema(self) -> StructType:
        """Return the full table schema; a handle opened with fewer columns must not drop any."""
        return (
            StructType.fromJson(self.version.schema)
            if self.version.schema
            else self.schema
        )

    def _write(self, df: DataFrame) -> str:
        self.schema = self.schema or df.schema
        required_columns = {
            (column.name, column.dataType.simpleString())
            for column in self._stored_schema()
        }
        if missing_columns := required_columns.difference(df.dtypes):
            raise ValueError(
                f"rows for {self.path} lack the columns {sorted(missing_columns)}"
            )
        part = _DATA_PREFIX + uuid.uuid4().hex
        df.write.parquet(self._location(part))
        return part

    def _commit(
        self,
        parts: Sequence[str],
        notes: Mapping[str, Any] | None = None,
        **changes: Any,
    ) -> None:
        number = self.version.number + 1
        manifest = (
            asdict(self.version)
            | changes
            | {"notes": {**self.version.notes, **(notes or {})}}
        )
        manifest.update(
            number=number, parts=parts, schema=self._stored_schema().jsonValue()
        )
        try:
            files.create_text(
                self.spark, self._version_file(number), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} has changed since it was opened"
            ) from error
        self.version = Version(**manifest)

    def _scan(self, parts: Sequence[str], schema: StructType | None) -> DataFrame:
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if not parts:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._location, parts))

    def _absolute(self, path: str) -> str:
        return _normalize_path(files.qualify_path(self.spark, path))

    def _load(self, version_file: str) -> Version:
        manifest = json.loads(files.read_text(self.spark, version_file))
        return Version(**{attr.name: manifest[attr.name] for attr in fields(Version)})

    def _location(self, part: str) -> str:
        return f"{self.path}/{part}" if part.startswith(_DATA_PREFIX) else part

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"


def _normalize_path(uri: str) -> str:
    """Normalize a file URI, since Spark reports the same path in several formats."""
    parsed_uri = urlsplit(uri)
    return f"{parsed_uri.scheme}://{parsed_uri.netloc}{unquote(parsed_uri.path)}"
