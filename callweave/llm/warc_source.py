"""The ``warc`` Spark data source, which exposes web archives as a table with one row per record.

The reader assigns whole files to partitions and applies the header filters given in the ``where`` option.
Headers are parsed and filtered first, so the payload of a rejected record is never decoded. No payloads are
decoded if the read schema omits that column.

Other read options are ``partition_bytes`` and ``skip_damaged``, which keeps the records preceding any corruption
instead of failing. Write options are ``file_bytes`` and the gzip ``level``; level 0 writes uncompressed files.
"""

import json
import operator
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from gzip import BadGzipFile
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callweave.llm import warc_format

# Maps column names to WARC header fields.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = (
    f"file string, {', '.join(f'{name} string' for name in HEADER_COLUMNS)}, "
    "content_length bigint, headers map<string,string>, payload binary"
)

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_FILTER_TYPES = {
    cls.__name__: cls
    for cls in (*_COMPARISONS, datasource.IsNull, datasource.IsNotNull, datasource.Not)
}
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_ROWS = 2048


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))


def serialize_filters(filters: Iterable[datasource.Filter]) -> str:
    """Serialize Spark filters to JSON for the ``where`` option, e.g. ``[["EqualTo", "record_type", "response"]]``."""

    def encode_filter(condition: datasource.Filter) -> list:
        if isinstance(condition, datasource.Not):
            return ["Not", encode_filter(condition.child)]
        (column,), *values = astuple(condition)
        return [type(condition).__name__, column, *values]

    return json.dumps(list(map(encode_filter, filters)))


def _build_filter(filter_type: str, operand: str | list, *values) -> datasource.Filter:
    if filter_type == "Not":
        return datasource.Not(_build_filter(*operand))
    if filter_type not in _FILTER_TYPES or operand not in (
        *HEADER_COLUMNS,
        "content_length",
        "file",
    ):
        raise ValueError(f"A header cannot decide {filter_type} on {operand}.")
    return _FILTER_TYPES[filter_type](
        (operand,),
        *(tuple(value) if filter_type == "In" else value for value in values),
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a supported filter on ``row`` using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


class WarcReader(datasource.DataSourceReader):
    """Reads a single file, or a directory recursively, skipping names that start with a dot or an underscore."""

    def __init__(self, schema: StructType, options: dict):
        self.schema = to_arrow_schema(schema)
        self.location = options["path"]
        self.partition_bytes = int(options.get("partition_bytes", 16 * 1024 * 1024))
        self.skip_damaged = options.get("skip_damaged", "false") == "true"
        self.conditions = [
            _build_filter(*spec) for spec in json.loads(options.get("where", "[]"))
        ]

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Accept the filters already in the ``where`` option and return the rest for Spark to evaluate.

        Spark reuses one reader for all queries on a loaded table, so a single query's filters must not mutate it.
        """
        return [condition for condition in filters if condition not in self.conditions]

    def partitions(self) -> list[datasource.InputPartition]:
        """Bin-pack files into partitions of up to ``partition_bytes``. A larger file gets its own partition."""
        file_system, path = _resolve_filesystem(self.location)
        root = file_system.get_file_info(path)
        entries = (
            [root]
            if root.is_file
            else file_system.get_file_info(fs.FileSelector(path, recursive=True))
        )
        files = [
            file
            for file in entries
            if file.is_file
            and not re.search("/[._]", file.path[len(path.rstrip("/")) :])
        ]
        groups, remaining_bytes = [], -1
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file.size > remaining_bytes:
                groups.append([])
                remaining_bytes = self.partition_bytes
            groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [datasource.InputPartition(paths) for paths in groups or [[]]]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records as Arrow batches of bounded size."""
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict]:
        fields = {name: field.lower() for name, field in HEADER_COLUMNS.items()}
        include_payload = "payload" in self.schema.names
        with BufferedReader(
            _resolve_filesystem(self.location)[0].open_input_file(path), 256 * 1024
        ) as stream:
            try:
                for headers, read_block in warc_format.iter_records(stream):
                    row = {name: headers.get(field) for name, field in fields.items()}
                    row.update(
                        file=path,
                        content_length=int(headers["content-length"]),
                        headers=headers,
                    )
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        yield (
                            {
                                **row,
                                "payload": warc_format.payload(headers, read_block()),
                            }
                            if include_payload
                            else row
                        )
            except (
                warc_format.DamagedArchiveError,
                BadGzipFile,
                EOFError,
                zlib.error,
            ) as error:
                if not self.skip_damaged:
                    raise warc_format.DamagedArchiveError(f"{path}: {error}") from error


@dataclass
class Drafts(datasource.WriterCommitMessage):
    """The final names of the files written by one task. Each is staged with a leading dot until commit."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes rows of header columns, extra ``headers`` and a ``block`` to new WARC files in a directory.

    Tasks write hidden staging files, and only those from task attempts that Spark accepts are committed, so
    retried or speculative tasks never produce duplicate records.
    """

    def __init__(self, options: dict):
        self.location = options["path"]
        self.file_bytes = int(options.get("file_bytes", 256 * 1024 * 1024))
        self.level = int(options.get("level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Drafts:
        """Write one task's rows, rolling over to a new file once the current one reaches ``file_bytes``."""
        file_system, folder = _resolve_filesystem(self.location)
        file_system.create_dir(folder)
        records = (
            self._encoded(row) for batch in iterator for row in batch.to_pylist()
        )
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}")
            staging_path = posixpath.join(folder, f".{names[-1]}")
            with file_system.open_output_stream(
                staging_path, compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                bytes_written = stream.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += stream.write(record)
        return Drafts(names)

    def commit(self, messages: list[Drafts]) -> None:
        """Rename the staging files to their final names."""
        file_system, folder = _resolve_filesystem(self.location)
        for name in (name for message in messages for name in message.names):
            file_system.move(
                posixpath.join(folder, f".{name}"), posixpath.join(folder, name)
            )

    def abort(self, messages: list[Drafts | None]) -> None:
        """Delete the staging files of this write's completed tasks."""
        file_system, folder = _resolve_filesystem(self.location)
        for name in (name for message in messages if message for name in message.names):
            file_system.delete_file(posixpath.join(folder, f".{name}"))

    def _encoded(self, row: dict) -> bytes:
        headers = {
            field: row.get(name) for name, field in HEADER_COLUMNS.items()
        } | dict(row.get("headers") or ())
        record = warc_format.serialize_record(headers, row["block"] or b"")
        return (
            warc_format.build_gzip_member(record, self.level) if self.level else record
        )


class WarcDataSource(datasource.DataSource):
    """Data source for WARC archives on any file system that Arrow supports."""

    @classmethod
    def name(cls) -> str:
        """Return the short name to pass to ``format``."""
        return "warc"

    def schema(self) -> str:
        """Return the full read schema as a DDL string."""
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        """Create a reader for the columns in ``schema``."""
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        """Create an append-only writer. Overwrite mode is not supported."""
        if overwrite:
            raise ValueError(
                "Archives can only be added to; write them in append mode."
            )
        return WarcWriter(self.options)
