"""Test file transfer and gzip validation using a fake URL, mock responses and synthetic corrupt files."""

import gzip
import io
import urllib.error
import urllib.request

import pytest

from starwake.sources import transfer

TEXT = b"".join(b"line %d\n" % number for number in range(100_000))
GZIPPED_TEXT = gzip.compress(TEXT)
URL = "https://archive.invalid/2025-12-01-0.json.gz"


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        pytest.param(GZIPPED_TEXT, ("ok", len(TEXT)), id="whole"),
        pytest.param(
            GZIPPED_TEXT + GZIPPED_TEXT, ("ok", 2 * len(TEXT)), id="two members"
        ),
        pytest.param(gzip.compress(b""), ("ok", 0), id="no lines"),
        pytest.param(
            GZIPPED_TEXT[: len(GZIPPED_TEXT) // 2], ("broken", None), id="cut in half"
        ),
        pytest.param(GZIPPED_TEXT[:-1], ("broken", None), id="last byte missing"),
        pytest.param(
            GZIPPED_TEXT[:-8] + b"\0" * 8, ("broken", None), id="wrong checksum"
        ),
        pytest.param(GZIPPED_TEXT + b"junk", ("broken", None), id="trailing junk"),
        pytest.param(TEXT, ("broken", None), id="not gzip"),
        pytest.param(b"", ("broken", None), id="no bytes"),
        pytest.param(None, ("missing", None), id="no file"),
    ],
)
def test_check_gzip(tmp_path, content, expected):
    if content is not None:
        (tmp_path / "hour.gz").write_bytes(content)
    assert transfer.check_gzip(f"file:{tmp_path}/hour.gz") == expected


class FakeResponse(io.BytesIO):
    def __init__(self, content, undelivered=0):
        super().__init__(content)
        self.length = undelivered


@pytest.fixture
def answers(monkeypatch):
    """Mock urlopen and return its queue of responses or HTTP error codes. No server is involved."""
    response_queue = []

    def fake_urlopen(request, timeout):
        response = response_queue.pop(0)
        if isinstance(response, int):
            raise urllib.error.HTTPError(
                request.full_url, response, "refused", {}, None
            )
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(transfer, "_RETRY_SECONDS", 0)
    return response_queue


def test_download_is_retried_until_complete(tmp_path, answers):
    answers += [
        503,
        FakeResponse(GZIPPED_TEXT[:100], undelivered=5),
        FakeResponse(GZIPPED_TEXT),
    ]
    assert transfer.copy_file(URL, str(tmp_path / "hour.gz")) is None
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "hour.gz": GZIPPED_TEXT
    }


def test_missing_file_is_not_retried(tmp_path, answers):
    answers += [404, FakeResponse(GZIPPED_TEXT)]
    assert (
        transfer.copy_file(URL, str(tmp_path / "new" / "hour.gz"))
        == transfer.NO_SUCH_FILE
    )
    assert list(tmp_path.iterdir()) == []


def test_failed_download_preserves_existing_file(tmp_path, answers):
    (tmp_path / "hour.gz").write_bytes(GZIPPED_TEXT)
    answers += [FakeResponse(b"part", undelivered=1) for _ in range(3)]
    assert "early" in transfer.copy_file(URL, str(tmp_path / "hour.gz"))
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "hour.gz": GZIPPED_TEXT
    }


def test_destination_error_is_raised_not_returned(tmp_path, answers):
    (tmp_path / "taken").write_bytes(b"")
    answers.append(FakeResponse(GZIPPED_TEXT))
    with pytest.raises(OSError):
        transfer.copy_file(URL, str(tmp_path / "taken" / "hour.gz"))
