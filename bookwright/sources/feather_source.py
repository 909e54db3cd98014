"""Spark data source for Feather files. After ``spark.dataSource.register(FeatherSource)``::

    df.write.format("feather").mode("append").save(folder)
    spark.read.format("feather").schema("Ticker string, source_file string").load(folder)

The reader assigns about ``splitBytes`` of input to each task: many small files, or some record batches of a large one.
It reads only the schema's columns, matched case-insensitively. If no schema is given, it uses the first file's.

The writer stages each task attempt in its own hidden folder. On commit, only the files of the attempts that Spark
accepted are moved into place, so a lost executor or a failed job leaves no files visible to readers.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from math import ceil
from operator import itemgetter
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.csv import CSVWriter
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from bookwright.sources.feather_parts import FileKind, FilePart, decode_parts
from bookwright.sources.files import files_in, open_folder

SPLIT_BYTES = 32 * 2**20
# Keeps each file small enough to open on a laptop.
ROWS_PER_FILE = 1_000_000

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 128 * 2**10
_COMMIT_THREADS = 32
_REGISTRATION_LOCK = Lock()


class FeatherSource(DataSource):
    """Data source for the 'feather' format.

    By default, the reader fails on a corrupt file. If ``kinds`` lists the expected file kinds (see `kinds_option`), it
    reports the outcome of each part instead, as described in `decode_parts`. To read specific files rather than a whole
    folder, set ``files`` to a Parquet table with their ``folder``, ``file_name`` and ``n_bytes``.

    The writer is append-only and never overwrites a file. It starts a new file every ``rowsPerFile`` rows, or names
    files by ``nameColumn``, whose equal values must be consecutive in one partition. ``formats`` may add a 'csv' copy.
    """

    @classmethod
    def name(cls) -> str:
        return "feather"

    def schema(self) -> StructType:
        filesystem, folder = open_folder(self.options["path"])
        for _, file_name, _ in _list_feather_files(self.options["path"]):
            with filesystem.open_input_file(f"{folder}/{file_name}") as source:
                return from_arrow_schema(
                    pa.ipc.open_file(source).schema, prefer_timestamp_ntz=True
                )
        raise FileNotFoundError(f"{folder} has no Feather file to take a schema from")

    def reader(self, schema: StructType) -> DataSourceReader:
        return _Reader(to_arrow_schema(schema.toNullable()), self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError(
                "Feather files are only appended; write to a new folder instead"
            )
        return _Writer(self.options)


@contextmanager
def feather_format(spark: SparkSession) -> Iterator[str]:
    """Register the data source if needed and yield its format name.

    Spark resolves the name in the thread's active session, so ``spark`` is made active for the duration of the block.
    """
    session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        with _REGISTRATION_LOCK:
            if (
                not spark._jsparkSession.sessionState()
                .dataSourceManager()
                .dataSourceExists(FeatherSource.name())
            ):
                spark.dataSource.register(FeatherSource)
        yield FeatherSource.name()
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())
        else:
            session_class.clearActiveSession()


def kinds_option(kinds: Sequence[FileKind]) -> str:
    """Serialize file kinds for the reader's ``kinds`` option. Column types come from the reader's schema."""
    return json.dumps(
        [
            (kind.name, kind.prefix, dict(zip(kind.columns, kind.schema.names)))
            for kind in kinds
        ]
    )


class _Reader(DataSourceReader):
    def __init__(self, schema: pa.Schema, options: Mapping[str, str]) -> None:
        self._schema, self._options = schema, options
        default_kind = (
            "file",
            "",
            {name.lower(): name for name in schema.names if name != "source_file"},
        )
        self._kinds = [
            FileKind(
                name,
                prefix,
                {
                    source: schema.field(target).type
                    for source, target in aliases.items()
                },
                aliases,
            )
            for name, prefix, aliases in (
                json.loads(options["kinds"]) if "kinds" in options else [default_kind]
            )
        ]

    def partitions(self) -> list[InputPartition]:
        """Plan input partitions from file sizes alone, without opening the files."""
        split_bytes = int(self._options.get("splitBytes", SPLIT_BYTES))
        partitions, partition_bytes = [[]], 0
        for uri, file_name, n_bytes in self._files():
            n_parts = max(1, ceil(n_bytes / split_bytes))
            for part_index in range(n_parts):
                if partitions[-1] and partition_bytes + n_bytes / n_parts > split_bytes:
                    partitions.append([])
                    partition_bytes = 0
                partitions[-1].append((uri, file_name, part_index, n_parts))
                partition_bytes += n_bytes / n_parts + _OPEN_COST_BYTES
        return list(map(InputPartition, partitions))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        open_folder_cached = cache(open_folder)

        def open_file(uri: str, file_name: str) -> pa.NativeFile:
            filesystem, folder = open_folder_cached(uri)
            return filesystem.open_input_file(f"{folder}/{file_name}")

        parts = (
            FilePart(name, partial(open_file, uri, name), *split)
            for uri, name, *split in partition.value
        )
        return decode_parts(
            parts, self._kinds, self._schema, with_outcomes="kinds" in self._options
        )

    def _files(self) -> Iterator[tuple[str, str, int]]:
        if "files" not in self._options:
            return _list_feather_files(self._options["path"])
        filesystem, folder = open_folder(self._options["files"])
        listing = pq.read_table(
            folder, filesystem=filesystem, columns=["folder", "file_name", "n_bytes"]
        )
        return zip(*listing.to_pydict().values())


@dataclass
class _AttemptCommitMessage(WriterCommitMessage):
    """Commit message that identifies the staging folder of one task attempt."""

    uri: str


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._uri = options["path"]
        self._job = uuid.uuid4().hex[:12]
        self._staging = f"{self._uri}/_staging-{self._job}"
        self._formats = options.get("formats", "feather").split(",")
        self._name_column = options.get("nameColumn")
        self._rows_per_file = int(options.get("rowsPerFile", ROWS_PER_FILE))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _AttemptCommitMessage:
        message = _AttemptCommitMessage(f"{self._staging}/{uuid.uuid4().hex}")
        filesystem, folder = open_folder(message.uri)
        filesystem.create_dir(folder)
        runs = (
            self._named_runs(iterator)
            if self._name_column
            else self._numbered_runs(iterator)
        )
        for stem, batches in groupby(runs, key=itemgetter(0)):
            with ExitStack() as stack:
                writers = []
                for _, batch in batches:
                    for extension in self._formats[len(writers) :]:
                        sink = stack.enter_context(
                            filesystem.open_output_stream(
                                f"{folder}/{stem}.{extension}"
                            )
                        )
                        writers.append(
                            stack.enter_context(
                                _file_writer(extension, sink, batch.schema)
                            )
                        )
                    for writer in writers:
                        writer.write_batch(batch)
        return message

    def commit(self, messages: list[_AttemptCommitMessage]) -> None:
        filesystem, folder = open_folder(self._uri)
        with ThreadPoolExecutor(_COMMIT_THREADS) as pool:
            staged_files = [
                file
                for files in pool.map(files_in, (msg.uri for msg in messages))
                for file in files
            ]
            file_names = [
                file.base_name for file in (*staged_files, *files_in(self._uri))
            ]
            if len(set(file_names)) < len(file_names):
                raise FileExistsError(f"Two files in {folder} would have the same name")
            list(
                pool.map(
                    lambda file: filesystem.move(
                        file.path, f"{folder}/{file.base_name}"
                    ),
                    staged_files,
                )
            )
        self._remove_staging()

    def abort(self, messages: list[_AttemptCommitMessage | None]) -> None:
        self._remove_staging()

    def _remove_staging(self) -> None:
        filesystem, staging_path = open_folder(self._staging)
        with suppress(FileNotFoundError):
            filesystem.delete_dir(staging_path)

    def _named_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[self._name_column])
            rows = batch.drop_columns(self._name_column)
            start = 0
            for stem, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield stem, rows[start:end]
                start = end

    def _numbered_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        partition_id = TaskContext.get().partitionId()
        n_written = 0
        for batch in batches:
            while len(batch):
                file_index, n_in_file = divmod(n_written, self._rows_per_file)
                chunk = batch[: self._rows_per_file - n_in_file]
                yield f"part-{partition_id:05}-{self._job}-{file_index:03}", chunk
                batch = batch[len(chunk) :]
                n_written = n_written + len(chunk)


def _list_feather_files(uri: str) -> Iterator[tuple[str, str, int]]:
    return (
        (uri, file.base_name, file.size)
        for file in files_in(uri)
        if file.base_name.endswith(".feather")
    )


def _file_writer(
    extension: str, sink: pa.NativeFile, schema: pa.Schema
) -> CSVWriter | pa.ipc.RecordBatchFileWriter:
    if extension == "csv":
        return CSVWriter(sink, schema)
    return pa.ipc.new_file(
        sink,
        schema,
        options=pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False),
    )
