"""Expand a table of files into rows per archive member, with work balanced across tasks.

A *file table* has a ``path`` column and either ``uri``, which tasks open themselves, or ``content``. Archives of
ordinary size are decoded by a single task. An archive large enough to cause a straggler is first split into pieces
using its ZIP central directory; Spark shuffles the pieces, and many tasks decompress them in parallel. For files
given by ``uri`` a piece is just a list of directory entries, so no payload is ever shuffled.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from uncrate.decode.archive import (
    MEMBER_METADATA_FIELDS,
    Decoder,
    decode_file,
    iter_batches,
    seek_compressed_data,
    select_entries,
)
from uncrate.decode.damage import DamagedInput
from uncrate.decode.directory import INVALID_OFFSET, Entry, read_directory
from uncrate.decode.storage import open_file
from uncrate.functions.columns import with_column_evaluated_once
from uncrate.scratch import materialize, store

PIECE_BYTES_CONF = "spark.uncrate.pieceBytes"

# Piece size is a fraction of the input bytes per task, clamped to these bounds. Streams have no known size, so use a default.
_PIECES_PER_TASK = 4
_MIN_PIECE_BYTES = 1 << 20
_MAX_PIECE_BYTES = 128 << 20
_STREAM_PIECE_BYTES = 8 << 20
_MAX_PIECE_MEMBERS = 1024
_OPEN_COST_BYTES = 4 << 10
# Keep output batches small: each row is in memory as Python objects, as Arrow arrays and in the serialised stream.
_OUTPUT_BATCH_BYTES = 2 << 20

_INPUT_COLUMNS = ("uri", "content", "entries", "is_large")
_ENTRIES_TYPE = pa.list_(
    pa.struct(
        [
            (name, pa.string() if name == "name" else pa.int64())
            for name in Entry._fields
        ]
    )
)
_PIECE_FIELDS = (
    ("uri", pa.string()),
    ("content", pa.binary()),
    ("entries", _ENTRIES_TYPE),
)


class _Workload(NamedTuple):
    """Task counts for all files and for large files only, and the size threshold above which a file is large."""

    tasks: int
    large_file_tasks: int
    piece_bytes: int
    has_large_files: bool
    fills_its_tasks: bool = True


def validate_task_count(tasks: int | None) -> None:
    if tasks is not None and tasks < 1:
        raise ValueError(f"The number of tasks must be at least 1, not {tasks}")


def _estimate_workload(files: DataFrame, tasks: int | None) -> _Workload:
    """Choose task count and piece size from the ``length`` column; streams and tables without one get defaults."""
    spark = files.sparkSession
    parallelism = tasks or spark.sparkContext.defaultParallelism
    configured_bytes = int(spark.conf.get(PIECE_BYTES_CONF, "0"))
    if files.isStreaming or "length" not in files.columns:
        default_bytes = (
            _MAX_PIECE_BYTES if "content" in files.columns else _STREAM_PIECE_BYTES
        )
        return _Workload(
            parallelism,
            parallelism,
            configured_bytes or default_bytes,
            has_large_files=True,
        )

    def get_task_count(n_bytes: int) -> int:
        return tasks or max(
            parallelism, math.ceil(n_bytes / (_MAX_PIECE_BYTES * _PIECES_PER_TASK))
        )

    length = F.col("length")
    huge_file_length = F.when(length > _MAX_PIECE_BYTES, length)
    size_stats = files.agg(
        F.sum(length + _OPEN_COST_BYTES), F.sum(huge_file_length), F.max(length)
    )
    total_bytes, huge_file_bytes, max_file_bytes = (
        value or 0 for value in size_stats.first()
    )
    target_bytes = total_bytes // (parallelism * _PIECES_PER_TASK)
    piece_bytes = configured_bytes or min(
        max(target_bytes, _MIN_PIECE_BYTES), _MAX_PIECE_BYTES
    )
    has_enough_splits = not tasks or total_bytes > tasks * _MAX_PIECE_BYTES
    return _Workload(
        get_task_count(total_bytes),
        get_task_count(huge_file_bytes),
        piece_bytes,
        max_file_bytes > piece_bytes,
        has_enough_splits,
    )


def _is_large(files: DataFrame, piece_bytes: int) -> Column:
    """Return a heuristic predicate for files worth splitting. Misclassification only affects performance."""
    if "length" in files.columns:
        return F.col("length") > piece_bytes
    # Unless the archive has a comment, this is the high byte of the entry count in its end of central directory record.
    has_many_members = F.substring("content", -11, 1) >= bytes(
        [_MAX_PIECE_MEMBERS // 256]
    )
    length = F.octet_length("content")
    return (length > piece_bytes) | ((length > _MIN_PIECE_BYTES) & has_many_members)


def _flat_map_files(
    files: DataFrame,
    fields: Sequence[tuple[str, pa.DataType]],
    expand: Callable[[dict, BinaryIO], Iterable[tuple]],
    estimate_bytes: Callable[[tuple], int],
) -> DataFrame:
    """Open each file and emit the rows that ``expand`` yields, as the file's passthrough columns followed by ``fields``."""
    passthrough_cols = [name for name in files.columns if name not in _INPUT_COLUMNS]
    input_cols = ["path", *(name for name in files.columns if name in _INPUT_COLUMNS)]
    schema = StructType(
        [files.schema[name] for name in passthrough_cols]
        + from_arrow_schema(pa.schema(fields)).fields
    )

    def expand_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple]]:
        # Copy only one file at a time out of the Arrow batch.
        for index, values in enumerate(zip(*batch.select(input_cols).columns)):
            file = {name: value.as_py() for name, value in zip(input_cols, values)}
            with (
                open_file(file["uri"])
                if file.get("uri")
                else io.BytesIO(file["content"])
            ) as stream:
                for row in expand(file, stream):
                    yield index, row

    def to_arrow(
        batch: pa.RecordBatch, chunk: list[tuple[int, tuple]]
    ) -> pa.RecordBatch:
        indexes, rows = zip(*chunk)
        passthrough_arrays = (
            batch.select(passthrough_cols).take(pa.array(indexes, pa.int32())).columns
        )
        field_arrays = [
            pa.array(values, arrow_type)
            for values, (_, arrow_type) in zip(zip(*rows), fields)
        ]
        return pa.record_batch([*passthrough_arrays, *field_arrays], names=schema.names)

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = iter_batches(
                expand_batch(batch),
                lambda indexed_row: estimate_bytes(indexed_row[1]),
                _OUTPUT_BATCH_BYTES,
            )
            yield from map(partial(to_arrow, batch), chunks)

    return files.mapInArrow(expand_partition, schema)


def _repack(content: bytes, entries: list[Entry]) -> tuple[bytes, list[Entry]]:
    """Return the compressed bytes of the given members, and their entries with offsets rebased onto those bytes."""
    source = io.BytesIO(content)
    piece = bytearray()
    rebased_entries = []
    for entry in entries:
        try:
            end = seek_compressed_data(source, entry) + entry.packed_size
        except DamagedInput:
            rebased_entries.append(entry._replace(offset=INVALID_OFFSET))
        else:
            rebased_entries.append(entry._replace(offset=len(piece)))
            piece += content[entry.offset : end]
    return bytes(piece), rebased_entries


def _split_into_pieces(
    decoder: Decoder, piece_bytes: int, file: dict, stream: BinaryIO
) -> Iterator[tuple]:
    """Split an archive into pieces of about ``piece_bytes`` uncompressed; yield any other file as a single piece."""
    uri = file.get("uri")
    content = file.get("content")
    try:
        selected_entries = (
            None if decoder.is_loose(file["path"]) else select_entries(stream, decoder)
        )
    except DamagedInput:
        selected_entries = None
    if selected_entries is None:
        yield uri, content, None
        return
    # A piece with no entries produces the row for the archive itself.
    yield None, b"", []
    for entries in iter_batches(
        selected_entries, lambda entry: entry.size, piece_bytes, _MAX_PIECE_MEMBERS
    ):
        yield (uri, None, entries) if uri else (None, *_repack(content, entries))


def _estimate_piece_bytes(piece: tuple) -> int:
    return len(piece[1] or b"") + 128 * len(piece[2] or ())


def _iter_decoded_rows(
    decoder: Decoder, strict: bool, file: dict, stream: BinaryIO
) -> Iterator[tuple]:
    null_values = (None,) * len(decoder.fields)
    entries = (
        None
        if file.get("entries") is None
        else [Entry(**entry) for entry in file["entries"]]
    )
    if entries == []:
        yield (0, None, None, *null_values)
    for entry_no, member, error_reason, values in decode_file(
        file["path"], stream, decoder, strict, entries
    ):
        yield (entry_no, member, error_reason, *(values or null_values))


def _estimate_decoded_bytes(decoder: Decoder, row: tuple) -> int:
    values = row[len(MEMBER_METADATA_FIELDS) :]
    return 0 if values[0] is None else decoder.weigh(values)


def _decode(files: DataFrame, decoder: Decoder, strict: bool) -> DataFrame:
    fields = (*MEMBER_METADATA_FIELDS, *decoder.fields)
    decoded = _flat_map_files(
        files,
        fields,
        partial(_iter_decoded_rows, decoder, strict),
        partial(_estimate_decoded_bytes, decoder),
    )
    return decoded.withColumnRenamed("path", "zipfile")


def store_members(
    files: DataFrame,
    decoder: Decoder,
    *,
    strict: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Materialize the same rows as ``expand_members`` for files stored inline in a table with no ``length`` column.

    Large files can only be identified by reading their content, so one pass decodes the small archives and splits
    the large ones. A second pass, if needed, reads only the resulting pieces.
    """
    validate_task_count(tasks)
    workload = _estimate_workload(files, tasks)
    fields = (*MEMBER_METADATA_FIELDS, *decoder.fields)

    def decode_or_split(file: dict, stream: BinaryIO) -> Iterator[tuple]:
        if file["is_large"]:
            return (
                (*(None,) * len(fields), piece)
                for piece in _split_into_pieces(
                    decoder, workload.piece_bytes, file, stream
                )
            )
        return (
            (*row, None) for row in _iter_decoded_rows(decoder, strict, file, stream)
        )

    def estimate_bytes(row: tuple) -> int:
        return (
            _estimate_piece_bytes(row[-1])
            if row[-1]
            else _estimate_decoded_bytes(decoder, row[:-1])
        )

    flagged_files = (files.coalesce(tasks) if tasks else files).withColumn(
        "is_large", _is_large(files, workload.piece_bytes)
    )
    rows_and_pieces = _flat_map_files(
        flagged_files,
        (*fields, ("piece", pa.struct(_PIECE_FIELDS))),
        decode_or_split,
        estimate_bytes,
    )
    staged = store(rows_and_pieces, n_pieces=F.count("piece"))
    decoded = (
        staged.frame.where(F.col("piece").isNull())
        .drop("piece")
        .withColumnRenamed("path", "zipfile")
    )
    if not staged.metrics["n_pieces"]:
        return decoded
    pieces = staged.frame.where(F.col("piece").isNotNull()).select(
        *files.drop(*_INPUT_COLUMNS).columns, "piece.*"
    )
    n_tasks = tasks or max(
        workload.tasks, staged.metrics["n_pieces"] // _PIECES_PER_TASK
    )
    return decoded.unionByName(
        materialize(_decode(pieces.repartition(n_tasks), decoder, strict))
    )


def expand_members(
    files: DataFrame,
    decoder: Decoder,
    *,
    strict: bool = False,
    tasks: int | None = None,
    spread_large_members: bool = False,
) -> DataFrame:
    """Decode the members of every file in a batch or streaming file table.

    The result has the file's passthrough columns, with ``path`` renamed ``zipfile``; then ``entry_no``, ``member`` and
    ``damage``; then the decoder's fields. Every file has exactly one row with ``entry_no`` 0, and every corrupt
    member has one row with the reason in ``damage``; the decoder's fields are null in both, except for a valid
    non-archive file. With ``strict``, corrupt input fails the job with an error that names the file.

    At most ``tasks`` tasks decompress members, and the result is independent of the task count. A single member cannot
    be decompressed in parallel: for decoders that emit many rows per member, ``spread_large_members`` repartitions
    the rows of very large members so that at least the downstream work is distributed.
    """
    validate_task_count(tasks)
    workload = _estimate_workload(files, tasks)
    is_stored_inline = "content" in files.columns

    def decode_balanced(
        inputs: DataFrame, pieces: DataFrame | None = None
    ) -> DataFrame:
        """Repartition and decode. Unsplit inline files are shuffled only if their table has too few splits for ``tasks``."""
        if pieces is not None:
            pieces = (
                pieces.repartition(workload.large_file_tasks)
                if is_stored_inline
                else pieces
            )
            inputs = inputs.unionByName(pieces, allowMissingColumns=True)
        if not (is_stored_inline and workload.fills_its_tasks):
            inputs = inputs.repartition(workload.tasks)
        return _decode(inputs.coalesce(tasks) if tasks else inputs, decoder, strict)

    if decoder.stops_early or not workload.has_large_files:
        return decode_balanced(files)

    is_large = _is_large(files, workload.piece_bytes)
    small_files = files.where(~is_large)
    large_files = files.where(is_large)
    if not is_stored_inline:
        large_files = large_files.repartition(workload.large_file_tasks)
    pieces = _flat_map_files(
        large_files,
        _PIECE_FIELDS,
        partial(_split_into_pieces, decoder, workload.piece_bytes),
        _estimate_piece_bytes,
    )
    if not spread_large_members:
        return decode_balanced(small_files, pieces)

    is_oversized = (
        F.zeroifnull(F.array_max("entries.size"))
        > workload.piece_bytes * _PIECES_PER_TASK
    )
    # Regular and oversized pieces reuse the same shuffle, so each archive is split only once.
    shuffled_pieces = with_column_evaluated_once(
        pieces.repartition(workload.large_file_tasks), "is_outsize", is_oversized
    )
    piece_groups = (
        shuffled_pieces.where(F.col("is_outsize") == flag).drop("is_outsize")
        for flag in (False, True)
    )
    regular_rows, oversized_rows = (
        _decode(group, decoder, strict) for group in piece_groups
    )
    balanced_rows = decode_balanced(small_files).unionByName(regular_rows)
    return balanced_rows.unionByName(
        oversized_rows.repartition(workload.large_file_tasks)
    )


def list_members(files: DataFrame) -> DataFrame:
    """List the entries in each ZIP central directory, without decompressing anything.

    The row layout matches ``expand_members``, with the fields ``packed_size`` and ``size``.
    """

    def iter_directory_rows(_: dict, stream: BinaryIO) -> Iterator[tuple]:
        try:
            entries = read_directory(stream)
        except DamagedInput as error:
            yield 0, None, error.reason, None, None
        else:
            yield 0, None, None, None, None
            yield from (
                (entry.entry_no, entry.name, None, entry.packed_size, entry.size)
                for entry in entries
            )

    if "content" not in files.columns:
        files = files.repartition(_estimate_workload(files, None).tasks)
    fields = (
        *MEMBER_METADATA_FIELDS,
        ("packed_size", pa.int64()),
        ("size", pa.int64()),
    )
    return _flat_map_files(
        files, fields, iter_directory_rows, lambda row: len(row[1] or "")
    ).withColumnRenamed("path", "zipfile")
