"""Executor-side Feather decoding: read record batches, validate them and add provenance columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Each row's origin, and the error message if its file could not be read.
PROVENANCE_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "row_no": pa.int64(),
        "file_kind": pa.string(),
        "problem": pa.string(),
    }
)
# The index and row count of the file part that a row belongs to.
PART_SCHEMA = pa.schema({"file_part": pa.int64(), "part_rows": pa.int64()})

# Small files are combined into batches of about this many rows before being returned to Spark.
_BATCH_ROWS = 20_000
_STATUS_SCHEMA = pa.unify_schemas([PROVENANCE_SCHEMA, PART_SCHEMA])


@dataclass(frozen=True)
class FileKind:
    """A category of files named ``<prefix>*.feather`` and its required columns, in lower case.

    ``renamed`` maps source column names to output names; other columns keep their names.
    """

    name: str
    prefix: str
    columns: Mapping[str, pa.DataType]
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> pa.Schema:
        """The output schema, with column renames applied."""
        return pa.schema(
            {
                self.renamed.get(name, name): dtype
                for name, dtype in self.columns.items()
            }
        )


class FilePart(NamedTuple):
    """One of ``n_parts`` even splits of a file's record batches."""

    file_name: str
    open: Callable[[], pa.NativeFile]
    number: int = 0
    n_parts: int = 1


def decode_parts(
    parts: Iterable[FilePart],
    kinds: Sequence[FileKind],
    schema: pa.Schema,
    with_outcomes: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Decode file parts into record batches with the given schema, numbering rows within each part.

    If ``with_outcomes`` is true, each part also yields a status row with a null ``row_no``. An unreadable part yields
    only that row, so each part is buffered in full. Otherwise, an unreadable part fails the task, and record batches
    are streamed as they are read.
    """

    def flush() -> list[pa.RecordBatch]:
        status_tables = (
            [pa.Table.from_pylist(statuses, _STATUS_SCHEMA)] if statuses else []
        )
        merged = pa.concat_tables(
            [schema.empty_table(), *pending, *status_tables], promote_options="default"
        )
        statuses.clear()
        pending.clear()
        return merged.select(schema.names).combine_chunks().to_batches(_BATCH_ROWS)

    statuses, pending, n_pending = [], [], 0
    for part in parts:
        kind = next(kind for kind in kinds if part.file_name.startswith(kind.prefix))
        provenance = {
            "source_file": part.file_name,
            "file_kind": kind.name,
            "file_part": part.number,
        }
        error_message = None
        n_rows = 0
        part_start = len(pending)
        # Failing to open a file does not indicate corruption, so let that error propagate for Spark to retry.
        with part.open() as source:
            try:
                for table in _read_part(source, part, kind, provenance):
                    pending.append(table)
                    n_rows, n_pending = n_rows + len(table), n_pending + len(table)
                    if n_pending >= _BATCH_ROWS and not with_outcomes:
                        yield from flush()
                        n_pending = 0
            except (pa.ArrowException, OSError, ValueError) as error:
                error_message, n_rows = str(error), 0
                del pending[part_start:]
        if with_outcomes:
            statuses.append(
                {**provenance, "problem": error_message, "part_rows": n_rows}
            )
        elif error_message is not None:
            raise ValueError(f"{part.file_name}: {error_message}")
        n_pending += 1
        if n_pending >= _BATCH_ROWS:
            yield from flush()
            n_pending = 0
    yield from flush()


def _read_part(
    source: pa.NativeFile,
    part: FilePart,
    kind: FileKind,
    provenance: Mapping[str, object],
) -> Iterator[pa.Table]:
    """Yield one table per record batch in the part. Only the required columns are read and decompressed."""
    reader = pa.ipc.open_file(source, options=pa.ipc.IpcReadOptions(use_threads=False))
    column_indices = {
        name.lower(): index for index, name in enumerate(reader.schema.names)
    }
    if missing := [name for name in kind.columns if name not in column_indices]:
        raise ValueError(f"Column {missing[0]} is missing")
    projection = sorted(column_indices[name] for name in kind.columns)
    if len(projection) < len(reader.schema):
        reader = pa.ipc.open_file(
            source,
            options=pa.ipc.IpcReadOptions(
                use_threads=False, included_fields=projection
            ),
        )
    start, stop = (
        reader.num_record_batches * index // part.n_parts
        for index in (part.number, part.number + 1)
    )
    batches = (
        pa.Table.from_batches([reader.get_batch(index)]) for index in range(start, stop)
    )

    n_read = 0
    # Validate column types even if the part has no batches.
    for batch in batches if start < stop else [reader.schema.empty_table()]:
        batch.validate(full=True)
        columns = {
            name: pa.repeat(value, len(batch)) for name, value in provenance.items()
        }
        columns["row_no"] = pa.array(
            np.arange(n_read, n_read + len(batch), dtype=np.int64)
        )
        for name, declared_type in kind.columns.items():
            columns[kind.renamed.get(name, name)] = _cast_to_declared_type(
                batch[projection.index(column_indices[name])], name, declared_type
            )
        n_read += len(batch)
        yield pa.table(columns)


def _cast_to_declared_type(
    column: pa.ChunkedArray, name: str, declared_type: pa.DataType
) -> pa.ChunkedArray:
    """Cast a column, allowing only differences that vary by writer: 64-bit string offsets and timestamp units."""
    actual_type = column.type
    if actual_type == declared_type:
        return column
    is_compatible_string = pa.types.is_large_string(actual_type) and pa.types.is_string(
        declared_type
    )
    is_compatible_timestamp = (
        pa.types.is_timestamp(actual_type)
        and pa.types.is_timestamp(declared_type)
        and actual_type.tz == declared_type.tz
    )
    if not (is_compatible_string or is_compatible_timestamp):
        raise ValueError(f"Column {name} is {actual_type}, not {declared_type}")
    return column.cast(declared_type, safe=False)
