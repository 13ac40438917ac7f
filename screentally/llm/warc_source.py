"""A Spark data source for web archives, registered as ``warc``.

Columns map to headers by name, so ``warc_target_uri`` is ``WARC-Target-URI``, and any header can be
read or written by including it in the schema. The following columns do not map to a header:

* ``payload``: the record's content block, excluding its ``http_head`` if it has one;
* ``headers``: all headers, keyed by lowercase name;
* ``file`` and ``offset``: where the record, or the gzip member that contains it, starts.

Filters on header columns are pushed down and evaluated before a record's block is read. If the
schema has neither ``payload`` nor ``http_head``, blocks are skipped entirely.

Prefer :func:`read_warc` to loading the format directly. Spark 4.1 caches the last filters pushed
down to a loaded Python data source and applies them to later queries on the same DataFrame.
"""

from __future__ import annotations

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from screentally.llm.rows import BATCH_BYTES, Batches, limit_arrow_batch_size
from screentally.llm.storage import resolve_filesystem
from screentally.llm.warc_records import Record, read_records, serialize_record
from screentally.sources.files import qualify_path

SCHEMA = (
    "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, "
    "warc_payload_digest string, warc_refers_to string, content_type string, "
    "content_length bigint, headers map<string,string>, http_head string, payload binary, "
    "file string, offset bigint"
)
PARTITION_BYTES = 16 << 20
FILE_BYTES = 256 << 20

_BLOCK_COLUMNS = frozenset({"http_head", "payload"})
_NON_HEADER_COLUMNS = _BLOCK_COLUMNS | {"headers", "file", "offset"}
_REQUIRED_COLUMNS = ("warc_type", "warc_record_id", "warc_date")
_ACRONYMS = frozenset({"warc", "id", "ip", "uri"})
_SUFFIXES = (".warc", ".warc.gz", ".wat.gz", ".wet.gz")
_BUFFER_BYTES = 1 << 18
_HEADER_BYTES = 1024
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}

Value = str | int | None


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with a session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves formats through the calling thread's active session, which a new thread lacks.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str | None = None,
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read the records matching ``where`` from a single archive or recursively from a folder.

    Whole files are packed into partitions of about ``partition_bytes``. Missing headers are null,
    a folder without archives yields no rows, and a corrupt file fails the job with its path in
    the error message.
    """
    register_warc(spark)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("partitionBytes", partition_bytes)
    )
    records_df = reader.load(qualify_path(spark, path))
    filtered_df = records_df if where is None else records_df.where(where)
    # observe() blocks pushdown of later filters, which makes the DataFrame safe to reuse.
    return filtered_df.observe(
        f"warc_{uuid.uuid4().hex}", count(lit(1)).alias("records")
    )


def write_warc(
    records: DataFrame, folder: str, compress: bool = True, file_bytes: int = FILE_BYTES
) -> None:
    """Append rows to a folder as archives of about ``file_bytes``, by default gzipped per record.

    ``warc_type``, ``warc_record_id`` and ``warc_date`` are required; null headers are omitted.
    Files stay hidden until the job commits, so failed or retried tasks add no extra records.
    """
    spark = records.sparkSession
    register_warc(spark)
    limit_arrow_batch_size(spark)
    writer = records.write.format("warc").options(
        compress=compress, fileBytes=file_bytes
    )
    writer.mode("append").save(qualify_path(spark, folder))


class WarcSource(datasource.DataSource):
    """The ``warc`` format, with the options ``partitionBytes``, ``fileBytes`` and ``compress``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        return WarcWriter(self.options["path"], compress, file_bytes)


class WarcReader(datasource.DataSourceReader):
    """Packs whole files into partitions and reads the records that match the pushed-down filters."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int) -> None:
        self.path = path
        self.partition_bytes = partition_bytes
        self.schema = to_arrow_schema(schema)
        self.numbers = {
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        }
        self.header_names = {
            name: name.lower().replace("_", "-")
            for name in schema.names
            if name not in _NON_HEADER_COLUMNS
        }
        self.conditions: list[tuple[str, Callable[[Value], bool | None]]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        unsupported_filters = []
        for condition in filters:
            inner = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            column = ".".join(getattr(inner, "attribute", ()))
            predicate = _compile_filter(condition)
            if predicate and column in self.header_names:
                self.conditions.append((column, predicate))
            else:
                unsupported_filters.append(condition)
        return unsupported_filters

    def partitions(self) -> list[datasource.InputPartition]:
        file_groups, group_bytes = [[]], 0
        for file in sorted(self._files(), key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and group_bytes + file.size > self.partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Batches:
        rows, estimated_bytes = [], 0
        for path in partition.value:
            for record in self._records(path):
                rows.append(self._row(path, record))
                estimated_bytes += _HEADER_BYTES + len(record.block or b"")
                if estimated_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, estimated_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _files(self) -> list[fs.FileInfo]:
        file_system, path = resolve_filesystem(self.path)
        if (file_info := file_system.get_file_info(path)).is_file:
            return [file_info]
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
        return [
            file for file in entries if file.is_file and file.path.endswith(_SUFFIXES)
        ]

    def _records(self, path: str) -> Iterator[Record]:
        with_blocks = not _BLOCK_COLUMNS.isdisjoint(self.schema.names)
        with io.BufferedReader(
            resolve_filesystem(self.path)[0].open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                yield from read_records(file, self._is_wanted, with_blocks)
            except ValueError as error:
                raise ValueError(f"{path}, near byte {file.tell()}: {error}") from error

    def _is_wanted(self, headers: Mapping[str, str]) -> bool:
        return all(
            predicate(self._value(headers, column))
            for column, predicate in self.conditions
        )

    def _value(self, headers: Mapping[str, str], column: str) -> Value:
        text = headers.get(self.header_names[column])
        if text is None or column not in self.numbers:
            return text
        return int(text) if text.removeprefix("-").isdecimal() else None

    def _row(self, path: str, record: Record) -> dict[str, object]:
        row = {
            column: self._value(record.headers, column) for column in self.header_names
        }
        row["http_head"], row["payload"] = record.http_parts()
        return row | {"headers": record.headers, "file": path, "offset": record.offset}


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes each task's rows to temporary files that are renamed when the job commits."""

    def __init__(self, folder: str, compress: bool, file_bytes: int) -> None:
        self.folder = folder
        self.compress = compress
        self.file_bytes = file_bytes

    def write(self, iterator: Batches) -> _WarcCommitMessage:
        file_system, folder = resolve_filesystem(self.folder)
        file_system.create_dir(folder)
        records = (self._record(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                uuid.uuid4().hex + (".warc.gz" if self.compress else ".warc")
            )
            temp_path = f"{folder}/.{file_names[-1]}.open"
            with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, folder = resolve_filesystem(self.folder)
        file_system.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(f"{folder}/.{name}.open", f"{folder}/{name}")

    def _record(self, row: Mapping[str, object]) -> bytes:
        if missing := [
            column for column in _REQUIRED_COLUMNS if row.get(column) is None
        ]:
            raise ValueError(f"a record lacks {', '.join(missing)}")
        headers = {
            _to_header_name(column): str(value)
            for column, value in row.items()
            if value is not None
            and column not in _NON_HEADER_COLUMNS
            and column != "content_length"
        }
        http_head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode()
        )
        return serialize_record(
            headers, http_head + (row.get("payload") or b""), self.compress
        )


def _to_header_name(column: str) -> str:
    words = column.split("_")
    return "-".join(
        [word.upper() if word in _ACRONYMS else word.title() for word in words]
    )


def _compile_filter(
    condition: datasource.Filter,
) -> Callable[[Value], bool | None] | None:
    """Compile a filter to a predicate with SQL three-valued logic, or return ``None`` if unsupported."""
    match condition:
        case datasource.IsNull():
            return lambda value: value is None
        case datasource.IsNotNull():
            return lambda value: value is not None
        case datasource.EqualNullSafe():
            return lambda value: value == condition.value
        case datasource.In() if None not in condition.value:
            return lambda value: None if value is None else value in condition.value
        case datasource.Not() if child_predicate := _compile_filter(condition.child):
            return lambda value: (
                None if child_predicate(value) is None else not child_predicate(value)
            )
        case _ if compare := _COMPARISONS.get(type(condition)):
            return lambda value: (
                None if value is None else compare(value, condition.value)
            )
    return None
