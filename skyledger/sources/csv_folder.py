"""Distributed reads and writes for a folder of CSV files whose names are derived from the data.

Spark's readers skip file names that start with ``_`` or ``.`` and fail on names containing ``:``, and its writers
cannot set file names. Tasks therefore do the file I/O through Arrow filesystems, and Spark handles the rest.
"""

import codecs
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.names import FILE_SUFFIX
from skyledger.session import shuffle_partitions
from skyledger.storage.files import StoragePath, resolve_arrow_path

CHUNK_BYTES = 4 << 20

# Invalid file names are percent-encoded and split into path segments within the length limit, each with this prefix.
_ESCAPE_PREFIX = "%%"
_MAX_NAME_BYTES = 255
_ESCAPED_PART = re.compile(".{1,200}")
_EMPTY_LINES = (b"\n", b"\r\n")


def encode_file_name(name: str) -> str:
    """Return the relative path for ``name``, escaping it only if it is not a valid file name."""
    if "/" not in name and "\0" not in name and len(name.encode()) <= _MAX_NAME_BYTES:
        return name
    return "/".join(
        _ESCAPE_PREFIX + part for part in _ESCAPED_PART.findall(quote(name, safe=""))
    )


def decode_file_name(path: str) -> str | None:
    """Invert ``encode_file_name``. Return None for a nested path that is not an encoded name."""
    decoded = unquote(
        "".join(part.removeprefix(_ESCAPE_PREFIX) for part in path.split("/"))
    )
    return (
        decoded if encode_file_name(decoded) == path else None if "/" in path else path
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read files as line-aligned chunks (``file_name``, ``content``), each prefixed with its file's header.

    Supports files of any size by splitting large ones across tasks. File contents are never shuffled.
    """
    folder_uri = StoragePath(spark, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(folder_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with io.BufferedReader(
                fs.open_input_file(f"{root}/{encode_file_name(row['file_name'])}")
            ) as file:
                content = _read_chunk(file, row["start"], row["start"] + chunk_bytes)
            yield pa.record_batch(
                {
                    "file_name": [row["file_name"]],
                    "content": [content.decode(errors="replace")],
                }
            )

    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(chunk_bytes))
    ).alias("start")
    chunks = (
        _list_csv_files(spark, folder_uri)
        .where("size > 0")
        .select("file_name", start_offsets)
    )
    repartitioned_df = chunks.repartition(
        shuffle_partitions(spark), "file_name", "start"
    )
    return repartitioned_df.mapInArrow(
        read_partition, "file_name string, content string"
    )


def read_with_schema(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files that share ``schema``, adding a ``file_name`` column. Multiline values are supported."""
    folder_uri = StoragePath(spark, folder).qualified()
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(folder_uri)
        options = (
            csv.ReadOptions(
                column_names=arrow_schema.names, skip_rows=1, use_threads=False
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=arrow_schema, null_values=[""], strings_can_be_null=True
            ),
        )
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with fs.open_input_file(f"{root}/{encode_file_name(name)}") as file:
                for csv_batch in csv.open_csv(file, *options):
                    yield csv_batch.add_column(
                        0, "file_name", pa.repeat(name, csv_batch.num_rows)
                    )

    files = _list_csv_files(spark, folder_uri).repartition(
        shuffle_partitions(spark), "file_name"
    )
    return files.mapInArrow(read_partition, f"file_name string, {schema.toDDL()}")


def write_files(lines: DataFrame, folder: str, header: str, order: str) -> None:
    """Overwrite each ``file_name`` with the header and its non-null ``line`` values, sorted by ``order``.

    Each file is written to a unique temporary path and then renamed, so readers never see a partial file,
    even if a task fails or runs twice. Other files are left unchanged.
    """
    target = StoragePath(lines.sparkSession, folder)
    target.make_folder()
    folder_uri = target.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(folder_uri)
        for name, chunks in groupby(_pieces(batches), itemgetter(0)):
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            path = f"{root}/{encode_file_name(name)}"
            with fs.open_output_stream(temp_path) as file:
                file.write(f"{header}\n".encode())
                for _, chunk in chunks:
                    file.write(chunk)
            if "/" in encode_file_name(name):
                fs.create_dir(path.rpartition("/")[0])
            fs.move(temp_path, path)
            yield pa.record_batch({"file_name": [name]})

    repartitioned_df = lines.repartition(
        shuffle_partitions(lines.sparkSession), "file_name"
    )
    sorted_df = repartitioned_df.sortWithinPartitions("file_name", order).select(
        "file_name", "line"
    )
    sorted_df.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _list_csv_files(spark: SparkSession, folder_uri: str) -> DataFrame:
    """List the ``file_name`` and ``size`` of each ``.csv`` file in a folder."""
    if not StoragePath(spark, folder_uri).exists():
        raise FileNotFoundError(f"There is no folder {folder_uri}")

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = {
            name: size
            for name, size in _walk(*resolve_arrow_path(folder_uri))
            if name and name.endswith(FILE_SUFFIX)
        }
        if sizes:
            yield pa.record_batch(
                {"file_name": list(sizes), "size": list(sizes.values())}
            )

    return spark.range(1, numPartitions=1).mapInArrow(
        list_files, "file_name string, size bigint"
    )


def _walk(
    fs: FileSystem, root: str, prefix: str = ""
) -> Iterator[tuple[str | None, int]]:
    for entry in fs.get_file_info(FileSelector(f"{root}/{prefix}")):
        if entry.is_file:
            yield decode_file_name(prefix + entry.base_name), entry.size
        elif entry.base_name.startswith(_ESCAPE_PREFIX):
            yield from _walk(fs, root, f"{prefix}{entry.base_name}/")


def _read_chunk(file: io.BufferedReader, start: int, end: int) -> bytes:
    """Read the header and the data lines that begin in the byte range ``[start, end)``."""
    header = file.readline().removeprefix(codecs.BOM_UTF8)
    while header in _EMPTY_LINES:
        header = file.readline()
    if start > file.tell():
        file.seek(start - 1)
        file.readline()
    lines = file.read(max(end - file.tell(), 0))
    return (
        header
        + lines
        + (file.readline() if lines and not lines.endswith(b"\n") else b"")
    )


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the file name and encoded text for each run of consecutive same-file lines in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        start = 0
        for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield name, "\n".join(
                [
                    *batch["line"][start:end]
                    .drop_null()
                    .to_numpy(zero_copy_only=False),
                    "",
                ]
            ).encode()
            start = end
