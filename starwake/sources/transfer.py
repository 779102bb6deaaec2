"""Copy and validate individual archive files inside Spark tasks. Files are streamed, never fully loaded into memory."""

import http.client
import posixpath
import re
import time
import urllib.error
import urllib.request
import uuid
import zlib
from collections.abc import Iterator

from pyarrow import fs

NO_SUCH_FILE = "the source has no such file"

_CHUNK_BYTES = 1 << 16
_ATTEMPTS = 3
_RETRY_SECONDS = 1.0
_TIMEOUT_SECONDS = 60


class SourceFetchError(Exception):
    """A file could not be fetched from the source. Target storage errors are not caught, so Spark retries the task."""


class SourceFileNotFoundError(SourceFetchError):
    """The file does not exist at the source. This error is not retryable."""


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _read_file_chunks(uri: str) -> Iterator[bytes]:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=128 * _CHUNK_BYTES
    ) as stream:
        yield from iter(lambda: stream.read(_CHUNK_BYTES), b"")


def _read_http_chunks(url: str) -> Iterator[bytes]:
    request = urllib.request.Request(url, headers={"User-Agent": "starwake"})
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        yield from iter(lambda: response.read(_CHUNK_BYTES), b"")
        if response.length:
            raise ConnectionError(
                f"the connection closed {response.length} bytes early"
            )


def _read_source_chunks(uri: str) -> Iterator[bytes]:
    try:
        yield from (
            _read_http_chunks(uri)
            if uri.startswith(("http://", "https://"))
            else _read_file_chunks(uri)
        )
    except (OSError, http.client.HTTPException) as error:
        is_http_not_found = isinstance(
            error, urllib.error.HTTPError
        ) and error.code in (404, 410)
        error_class = (
            SourceFileNotFoundError
            if is_http_not_found or isinstance(error, FileNotFoundError)
            else SourceFetchError
        )
        raise error_class(str(error)) from error


def _copy_once(source: str, target: str) -> None:
    chunks = _read_source_chunks(source)
    first_chunk = next(chunks, b"")
    filesystem, path = resolve_filesystem(target)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    # Spark ignores dot-prefixed files, and the UUID gives each retried or speculative task its own temp file.
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(first_chunk)
            for chunk in chunks:
                stream.write(chunk)
    except SourceFetchError:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def copy_file(source: str, target: str) -> str | None:
    """Atomically copy a file byte for byte, with retries. Return the failure reason, or ``None`` on success."""
    for attempt in range(_ATTEMPTS):
        time.sleep(attempt * _RETRY_SECONDS)
        try:
            _copy_once(source, target)
            return None
        except SourceFileNotFoundError:
            return NO_SUCH_FILE
        except SourceFetchError as error:
            reason = str(error)
    return reason


def check_gzip(uri: str) -> tuple[str, int | None]:
    """Validate a gzip file and return ``('ok', uncompressed size)``, ``('missing', None)`` or ``('broken', None)``."""
    uncompressed_size, decompressor = 0, None
    try:
        for chunk in _read_file_chunks(uri):
            while chunk:
                if decompressor is None or decompressor.eof:
                    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
                uncompressed_size += len(decompressor.decompress(chunk))
                chunk = decompressor.unused_data
    except FileNotFoundError:
        return "missing", None
    except zlib.error:
        return "broken", None
    return (
        ("ok", uncompressed_size)
        if decompressor is not None and decompressor.eof
        else ("broken", None)
    )
