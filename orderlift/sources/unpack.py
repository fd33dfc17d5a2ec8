"""Executor-side helpers that decompress files and split them into blocks of unparsed records.

Each file is decompressed as a stream and emitted in bounded-size blocks, so its full text is never
held in memory. This module is pickled by value for the executors, so it must not import from the
package.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import sys
import tarfile
import zlib
from collections.abc import Generator, Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import IO, Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_CHARS = 1 << 20
BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "dataset": pa.string(),
        "file_format": pa.string(),
        "member_name": pa.string(),
        "header": pa.string(),
        "first_row_no": pa.int64(),
        "records": pa.list_(pa.string()),
        "fault": pa.string(),
    }
)

_BLOCKS_PER_BATCH = 16
_FILE_METADATA_COLUMNS = {"file_path", "dataset", "file_format", "file_size"}
# A field is quoted only if it starts with a quote. Each record pattern matches either a complete
# record or the remaining input.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_CSV_RECORD_PATTERN = re.compile(
    rf'[^"\n]*+\n|{_CSV_FIELD}(?:,{_CSV_FIELD})*+\n|.+', re.DOTALL
)
_LINE_PATTERN = re.compile(r"[^\n]*+\n|.+")

# Yields blocks and returns the file's error code, if any.
BlockGenerator = Generator[dict[str, Any], None, str | None]


class _ChunkStream(io.RawIOBase):
    """A non-seekable stream over consecutive byte chunks, truncated to ``size`` bytes."""

    def __init__(self, chunks: Iterable[bytes], size: int) -> None:
        self._chunks = filter(None, chunks)
        self._left = size
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        if bytes_read := self._current.readinto(target):
            return bytes_read
        chunk = next(self._chunks, b"")[: self._left]
        self._left -= len(chunk)
        self._current = io.BytesIO(chunk)
        return self._current.readinto(target)


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's blocks, then a trailer row with no records and any error in ``fault``."""
    files = groupby(chain.from_iterable(map(_runs, batches)), itemgetter(0))
    blocks = chain.from_iterable(
        _iter_blocks_with_trailer(origin, map(itemgetter(1), runs))
        for origin, runs in files
    )
    while batch_rows := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, BLOCK_SCHEMA)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[dict[str, Any], bytes]]:
    """Yield file metadata and concatenated bytes for each run of consecutive rows from one file."""
    change_masks = (
        pc.not_equal(batch[name][1:], batch[name][:-1])
        for name in ("file_path", "dataset")
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(pc.or_(*change_masks)) + 1, len(batch)]
    ):
        chunks = pa.ListArray.from_arrays([start, end], batch["file_bytes"])
        origin = {
            name: batch[name][start].as_py()
            for name in _FILE_METADATA_COLUMNS & set(batch.column_names)
        }
        yield origin, pc.binary_join(chunks, b"")[0].as_py()


def _iter_blocks_with_trailer(
    origin: dict[str, Any], chunks: Iterable[bytes]
) -> Iterator[dict[str, Any]]:
    raw_stream = io.BufferedReader(
        _ChunkStream(chunks, origin.get("file_size", sys.maxsize))
    )
    try:
        error = yield from _iter_file_blocks(raw_stream, origin)
    except (gzip.BadGzipFile, EOFError, ValueError, zlib.error, tarfile.TarError):
        error = "corrupt"
    yield origin | {"fault": error}


def _iter_file_blocks(
    raw_stream: io.BufferedReader, origin: dict[str, Any]
) -> BlockGenerator:
    file_format = origin["file_format"]
    if file_format is None:
        return "unknown_format"
    if file_format == "csv":
        return (yield from _iter_text_blocks(raw_stream, origin))
    if not raw_stream.peek(1):
        return "corrupt"
    is_archive = file_format == "tar.gz"
    with gzip.GzipFile(fileobj=raw_stream, mode="rb") as stream:
        error = yield from (_iter_archive_blocks if is_archive else _iter_text_blocks)(
            stream, origin
        )
        # Drain the stream: corruption takes precedence over other errors and may only show at EOF.
        while stream.read(BLOCK_CHARS):
            pass
        uncompressed_size = stream.tell()
    return (
        "corrupt"
        if is_archive and uncompressed_size % tarfile.BLOCKSIZE != 0
        else error
    )


def _iter_archive_blocks(stream: IO[bytes], origin: dict[str, Any]) -> BlockGenerator:
    error, found_member = "no_member", False
    with tarfile.open(
        fileobj=stream, mode="r:", encoding="utf-8", errors="replace"
    ) as archive:
        for member in archive:
            if not member.isfile() or posixpath.basename(member.name).startswith("._"):
                continue
            if found_member:
                error = "many_members"
            else:
                member_origin = origin | {"member_name": member.name}
                error = yield from _iter_text_blocks(
                    archive.extractfile(member), member_origin
                )
            found_member = True
    return error


def _iter_text_blocks(stream: IO[bytes], origin: dict[str, Any]) -> BlockGenerator:
    """Yield blocks of JSON lines or CSV records. The first CSV record becomes the ``header``."""
    is_csv = origin["file_format"] != "json.gz"
    text = io.TextIOWrapper(
        stream, encoding="utf-8-sig" if is_csv else "utf-8", newline="\n"
    )
    header, first_row_no = None, 1
    try:
        for records in _iter_record_batches(
            text, _CSV_RECORD_PATTERN if is_csv else _LINE_PATTERN
        ):
            if is_csv:
                records = [record for record in records if record not in ("\n", "\r\n")]
                if records and header is None:
                    header = records.pop(0)
            yield origin | {
                "header": header,
                "first_row_no": first_row_no,
                "records": records,
            }
            first_row_no += len(records)
    except UnicodeDecodeError:
        return "bad_encoding"
    finally:
        text.detach()
    return None


def _iter_record_batches(
    text: IO[str], pattern: re.Pattern[str]
) -> Iterator[list[str]]:
    """Yield batches of records with their line endings.

    The last record of a chunk may be incomplete, so it is carried over to the next chunk.
    """
    records = pattern.findall(text.read(BLOCK_CHARS))
    while records and (next_chunk := text.read(max(BLOCK_CHARS, len(records[-1])))):
        yield records[:-1]
        records = pattern.findall(records[-1] + next_chunk)
    yield records
