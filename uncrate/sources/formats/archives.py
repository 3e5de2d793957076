"""Data sources for DICOM headers and zipped text."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset, fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from uncrate.decode.archive import Decoder, decode_file, iter_batches
from uncrate.decode.images import HeaderDecoder
from uncrate.decode.lines import LineBlockDecoder
from uncrate.decode.storage import open_file, resolve_uri
from uncrate.functions.paths import (
    ARCHIVE_PATTERN,
    HIDDEN_SEGMENT,
    MEMBER_SEPARATOR,
    glob_to_regex,
)
from uncrate.sources.dicom import (
    DEFAULT_KEY_FILTER,
    HEADER_SCHEMA,
    ROWIDS_PER_FILE,
    check_suffix,
)
from uncrate.sources.dictionary import StandardDictionary
from uncrate.sources.files import normalize_path
from uncrate.sources.formats.common import (
    MIN_TASKS,
    to_record_batch,
    choice,
    parse_bool_option,
    parse_task_count,
)
from uncrate.sources.text import LINE_SCHEMA

_BYTES_PER_TASK = 128 << 20
_INVENTORY_ROWS_PER_TASK = 256
# Match Spark's file sources, which also skip files that Hadoop is still copying.
_HIDDEN = re.compile(HIDDEN_SEGMENT + r"|\._COPYING_(?:/|\Z)")


def serialize_tag_dictionary(dictionary: Mapping[str, str]) -> str:
    """Serialize a tag dictionary for the ``tagDictionary`` option."""
    return ",".join(f"{tag}={vr}" for tag, vr in dictionary.items())


class DicomFormat(DataSource):
    """Data source for DICOM headers in archives and standalone files.

    Options: ``pathGlobFilter``, ``recursiveFileLookup``, ``numPartitions``, ``dicomKeysFilter``, ``tagDictionary``,
    ``basePath``, ``inventory`` and ``mode`` (``FAILFAST`` by default, or ``DROPMALFORMED``).
    """

    @classmethod
    def name(cls) -> str:
        return "zipdcm"

    def schema(self) -> str:
        return HEADER_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _DicomReader(schema, self.options)


class ZipTextFormat(DataSource):
    """Data source for text lines in archives, each prefixed with its archive path and member name.

    Options: ``pathGlobFilter``, ``recursiveFileLookup``, ``numPartitions``, ``keepLineEnding``, ``basePath``,
    ``inventory`` and ``mode`` (``DROPMALFORMED`` by default, or ``FAILFAST``).
    """

    @classmethod
    def name(cls) -> str:
        return "Zip"

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _TextReader(schema, self.options)


class _File(NamedTuple):
    number: int
    path: str
    uri: str


class _InventorySplit(NamedTuple):
    """The ``[start::step]`` slice of a row group that begins at row offset ``n_before`` in the inventory."""

    row_group: dataset.Fragment
    n_before: int
    start: int
    step: int


def _resolve_root(path: str, base: str | None) -> tuple[str, str]:
    """Return the prefix for output paths under a root, and the root's URI."""
    filesystem, root = resolve_uri(path)
    uri = f"file:{root}" if isinstance(filesystem, fs.LocalFileSystem) else path
    if base is None:
        return path, uri
    base_prefix = resolve_uri(base)[1].rstrip("/") + "/"
    if not f"{root}/".startswith(base_prefix):
        raise ValueError(f"{path} does not lie beneath {base}")
    return root[len(base_prefix) :], uri


class _ArchiveReader(DataSourceReader):
    def __init__(
        self,
        schema: StructType,
        options: Mapping[str, str],
        decoder: Decoder,
        default_mode: str,
    ):
        self.arrow_schema = to_arrow_schema(schema)
        self.decoder = decoder
        self.root = options.get("path")
        if not self.root:
            raise ValueError("The path to load is not set")
        self.shown_root, self.root_uri = _resolve_root(
            normalize_path(self.root), options.get("basePath")
        )
        self.inventory = options.get("inventory")
        self.name_pattern = re.compile(
            glob_to_regex(options.get("pathGlobFilter", ARCHIVE_PATTERN))
        )
        self.recursive = parse_bool_option(options, "recursiveFileLookup", True)
        self.strict = (
            choice(options, "mode", default_mode, ("FAILFAST", "DROPMALFORMED"))
            == "FAILFAST"
        )
        self.tasks = parse_task_count(options, "numPartitions")

    def root_type(self, must_exist: bool) -> fs.FileType:
        filesystem, root = resolve_uri(self.root)
        file_type = filesystem.get_file_info(root).type
        if must_exist and file_type == fs.FileType.NotFound:
            raise FileNotFoundError(f"Path does not exist: {self.root}")
        return file_type

    def _is_selected(self, rel_path: str, length: int | None) -> bool:
        directory, _, name = rel_path.rpartition("/")
        is_visible = bool(length) and not _HIDDEN.search(rel_path)
        return (
            is_visible
            and (self.recursive or not directory)
            and bool(self.name_pattern.fullmatch(name))
        )

    def _file(self, file_no: int, rel_path: str) -> _File:
        return _File(
            file_no,
            f"{self.shown_root}/{rel_path}" if self.shown_root else rel_path,
            f"{self.root_uri}/{rel_path}",
        )

    def partitions(self) -> list[InputPartition]:
        """Assign files (largest first) or inventory splits to partitions round-robin."""
        filesystem, root = resolve_uri(self.root_uri)
        if self.root_type(must_exist=False) == fs.FileType.File:
            return [
                InputPartition(
                    [
                        _File(
                            1, self.shown_root or root.rpartition("/")[2], self.root_uri
                        )
                    ]
                )
            ]
        if self.inventory:
            splits = list(self._inventory_shares())
            n_tasks = self.tasks or len(splits)
        else:
            listing = filesystem.get_file_info(
                fs.FileSelector(root, allow_not_found=True, recursive=self.recursive)
            )
            sizes = {info.path[len(root) :].lstrip("/"): info.size for info in listing}
            numbered_files = enumerate(
                sorted(
                    rel_path
                    for rel_path in sizes
                    if self._is_selected(rel_path, sizes[rel_path])
                ),
                1,
            )
            files_by_size = sorted(numbered_files, key=lambda file: -sizes[file[1]])
            splits = [self._file(*file) for file in files_by_size]
            n_tasks = self.tasks or max(
                MIN_TASKS,
                sum(sizes[rel_path] for _, rel_path in files_by_size)
                // _BYTES_PER_TASK,
            )
        n_tasks = max(min(n_tasks, len(splits)), 1)
        return [InputPartition(splits[task::n_tasks]) for task in range(n_tasks)]

    def _inventory_shares(self) -> Iterator[_InventorySplit]:
        filesystem, path = resolve_uri(self.inventory)
        row_offset = 0
        for file in dataset.dataset(path, filesystem=filesystem).get_fragments():
            for row_group in file.split_by_row_group():
                n_rows = row_group.row_groups[0].num_rows
                step = max(
                    math.ceil(n_rows / _INVENTORY_ROWS_PER_TASK),
                    min(self.tasks or 0, n_rows),
                )
                yield from (
                    _InventorySplit(row_group, row_offset, start, step)
                    for start in range(step)
                )
                row_offset += n_rows

    def _files(self, split: _File | _InventorySplit) -> list[_File]:
        if isinstance(split, _File):
            return [split]
        inventory_table = split.row_group.to_table(columns=["path", "length"])
        indexes = range(split.start, len(inventory_table), split.step)
        rows = zip(indexes, *inventory_table.take(list(indexes)).to_pydict().values())
        return [
            self._file(split.n_before + i + 1, path)
            for i, path, size in rows
            if self._is_selected(path, size)
        ]

    def decoded(
        self, partition: InputPartition
    ) -> Iterator[tuple[_File, int, str | None, tuple]]:
        """Decode a partition's files and yield each row with its file, entry number and member name."""
        for file in (file for split in partition.value for file in self._files(split)):
            with open_file(file.uri) as stream:
                for entry_no, member, _, row in decode_file(
                    file.path, stream, self.decoder, self.strict
                ):
                    if row is not None:
                        yield file, entry_no, member, row


class _DicomReader(_ArchiveReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        serialized_tags = options.get("tagDictionary")
        dictionary = (
            StandardDictionary()
            if serialized_tags is None
            else dict(re.findall(r"(\w{8})=(\w\w)", serialized_tags))
        )
        decoder = HeaderDecoder(
            dictionary, options.get("dicomKeysFilter", DEFAULT_KEY_FILTER).split(",")
        )
        super().__init__(schema, options, decoder, default_mode="FAILFAST")
        if self.root_type(must_exist=True) == fs.FileType.File:
            check_suffix(self.root)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                file.number * ROWIDS_PER_FILE + entry_no,
                file.path if member is None else file.path + MEMBER_SEPARATOR + member,
                meta,
            )
            for file, entry_no, member, (meta, *_) in self.decoded(partition)
        )
        for batch in iter_batches(rows, lambda row: len(row[2])):
            yield to_record_batch(
                [pa.array(column) for column in zip(*batch)], self.arrow_schema
            )


class _TextReader(_ArchiveReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        super().__init__(
            schema, options, LineBlockDecoder(), default_mode="DROPMALFORMED"
        )
        self.keep_endings = parse_bool_option(options, "keepLineEnding", False)
        self.root_type(must_exist=self.strict)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        blocks = (
            self._labelled(file.path, member, row[0])
            for file, _, member, row in self.decoded(partition)
        )
        for batch in iter_batches(blocks, lambda lines: lines.nbytes):
            yield to_record_batch([pa.concat_arrays(batch)], self.arrow_schema)

    def _labelled(self, zipfile: str, member: str, raw_lines: list[bytes]) -> pa.Array:
        try:
            lines = pa.array(raw_lines, pa.binary()).cast(pa.string())
        except pa.ArrowInvalid as error:
            if self.strict:
                raise ValueError(
                    f"A line of {zipfile}{MEMBER_SEPARATOR}{member} is not valid UTF-8"
                ) from error
            lines = pa.array(
                [
                    raw
                    for raw in raw_lines
                    if raw.decode(errors="ignore").encode() == raw
                ],
                pa.string(),
            )
        if not self.keep_endings:
            lines = pc.replace_substring(
                pc.replace_substring(lines, "\r\n", ""), "\n", ""
            )
        return pc.binary_join_element_wise(f"{zipfile}, {member} ", lines, "")
