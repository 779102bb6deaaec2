import base64
import hashlib
import struct
from itertools import accumulate

import pytest
import zstandard
from pyspark.errors import AnalysisException

from starwake.llm.seekable import BundleWriter, read_frames
from starwake.llm.warc import WarcArchive, ArchiveLayout
from starwake.session import create_small_dataframe
from tests.llm.corpus import pages, generate_text, to_sorted_tuples

ROWS = [
    *(
        (page_id, f"http://a.test/{page_id}", generate_text(page_id % 30, 40))
        for page_id in range(40)
    ),
    (50, None, None),
    (51, "", ""),
    (52, "http://é.test/", "é😀\r\n\r\nWARC/1.1\r\n\r\n"),
    (52, "http://é.test/", "é😀\r\n\r\nWARC/1.1\r\n\r\n"),
    (53, "http://a.test/long", generate_text(1, 30_000)),
    (-4, "http://a.test/first", generate_text(1, 30_000)),
    (None, "http://a.test/none", generate_text(3, 40)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive")
    WarcArchive(spark, str(path)).write(
        pages(spark, ROWS).coalesce(2),
        layout=ArchiveLayout(frame_bytes=1500, bundle_records=15),
    )
    (path / "bundles" / ".lost-task.draft").write_bytes(b"half a frame")
    return path


def test_pages_round_trip_with_null_html_as_empty_string(spark, folder):
    expected = [(page_id, url, html or "") for page_id, url, html in ROWS]
    assert to_sorted_tuples(
        WarcArchive(spark, str(folder)).pages().collect()
    ) == to_sorted_tuples(expected)


def test_duplicate_payloads_become_revisit_records_referencing_min_page_id(
    spark, folder
):
    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        min_page_id = min(
            row[0]
            for row in ROWS
            if row[0] is not None and (row[2] or "") == (html or "")
        )
        type_and_reference = (
            ("response", None)
            if page_id in (min_page_id, None)
            else ("revisit", min_page_id)
        )
        return (
            page_id,
            *type_and_reference,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )

    records = (
        WarcArchive(spark, str(folder))
        .records()
        .drop("record_id", "url", "payload")
        .collect()
    )
    assert to_sorted_tuples(records) == to_sorted_tuples(
        build_expected_record(page_id, html) for page_id, _, html in ROWS
    )


def test_independent_reader_locates_records_via_seek_table_and_index(spark, folder):
    entries = WarcArchive(spark, str(folder)).index().collect()
    assert (
        len({entry.bundle for entry in entries}) > 2
        and max(entry.frame for entry in entries) > 1
    )
    for entry in entries:
        data = (folder / "bundles" / entry.bundle).read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        seek_table = list(struct.iter_unpack("<III", data[-9 - 12 * num_frames : -9]))
        frame_offsets = list(accumulate((row[0] for row in seek_table), initial=0))
        assert (magic, *struct.unpack_from("<II", data, frame_offsets[-1])) == (
            0x8F92EAB1,
            0x184D2A5E,
            12 * num_frames + 9,
        )
        frame = zstandard.decompress(
            data[frame_offsets[entry.frame] : frame_offsets[entry.frame + 1]]
        )
        record = frame[entry.offset : entry.offset + entry.length]
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and f"WARC-Record-ID: <{entry.record_id}>".encode() in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert (
            record
            in zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )


def test_fetches_records_by_id_and_rejects_overwrite(spark, folder):
    archive = WarcArchive(spark, str(folder))
    records_df = archive.fetch(
        create_small_dataframe(
            spark, [("urn:crawl:page:7",), ("unknown",)], "record_id string"
        )
    )
    assert [row.payload for row in records_df.collect()] == [ROWS[7][2].encode()]
    with pytest.raises(AnalysisException):
        archive.write(pages(spark, ROWS[:1]))


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    archive = WarcArchive(spark, str(tmp_path))
    rows = [
        (1, "u\r\nWARC-Type: x", "ab"),
        (2, "u", "ab"),
        (3, "u", "aé"),
        (4, "u", "aé"),
    ]
    archive.write(pages(spark, rows), min_revisit_bytes=3)
    records = to_sorted_tuples(
        archive.records().select("page_id", "url", "refers_to").collect()
    )
    assert records == [
        (1, "u%0D%0AWARC-Type:%20x", None),
        (2, "u", None),
        (3, "u", None),
        (4, "u", 3),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages(spark, []))
    assert archive.records().isEmpty()


def test_bundle_write_is_idempotent_and_corruption_is_isolated_to_one_frame(tmp_path):
    for _ in range(2):
        writer = BundleWriter(str(tmp_path), level=3)
        assert [writer.add_frame(content) for content in (b"first", b"second")] == [
            0,
            1,
        ]
        path = tmp_path / writer.finish("part-", ".zst")
    assert list(tmp_path.iterdir()) == [path]
    path.write_bytes(path.read_bytes().replace(b"first", b"frost"))
    assert list(read_frames(str(path), [1])) == [b"second"]
    with pytest.raises(ValueError, match="damaged"):
        list(read_frames(str(path), [0]))
