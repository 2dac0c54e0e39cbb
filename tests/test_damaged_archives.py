"""Tests for corrupt archive handling. All archives are synthetic and intentionally corrupted."""

import io
import itertools
import zipfile

import pytest

from tests.helpers import index_by_key, write_tables
from wardbook.catalog import QUERIES
from wardbook.sources.file_tasks import StorageError, TextFormat, iter_file_blocks

ZIPPED_FORMAT = TextFormat(
    "iso-8859-1", zipped=True, header_marker="Case", header_within=51
)
LINES = ["Case No.\tVisit Date", "2800001\t01.02.2022", "end"]


def make_archive(compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        archive.writestr("extract.txt", "\n".join(LINES))
    return bytearray(buffer.getvalue())


def make_mislabelled_archive():
    """Return a deflated archive with one bit flipped so its central directory declares bzip2."""
    corrupted = make_archive()
    corrupted[corrupted.rfind(b"PK\x01\x02") + 10] ^= 4
    return bytes(corrupted)


@pytest.fixture
def damage_in_every_feed(tmp_path):
    feeds = "admissions discharges inflight surgeries ucc soc soc_plan".split()
    versions = [{"run_no": 1, "prelim_flag": "Y"}, {"run_no": 2, "prelim_flag": "N"}]
    corrupt_file = {"file_name": "damaged.zip", "content": make_mislabelled_archive()}
    files = [
        corrupt_file | version | {"delivery_id": delivery_id, "feed": feed}
        for delivery_id, (feed, version) in enumerate(
            itertools.product(feeds, versions)
        )
    ]
    return write_tables(tmp_path, extract_files=files)


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
)
def test_any_bit_flip_yields_original_lines_or_marks_file_unreadable(method):
    for bit in range(8 * len(make_archive(method))):
        corrupted = make_archive(method)
        corrupted[bit // 8] ^= 1 << bit % 8
        last_block = list(iter_file_blocks(io.BytesIO(corrupted), ZIPPED_FORMAT))[-1]
        assert not last_block["readable"] or last_block["lines"] == LINES


def test_storage_error_is_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError("connection reset")

    with pytest.raises(StorageError, match="connection reset"):
        list(iter_file_blocks(FailingStream(make_archive()), ZIPPED_FORMAT))


def test_only_archive_with_wrong_compression_method_is_rejected(spark, tmp_path):
    delivery = {"feed": "soc", "run_no": 1, "prelim_flag": "N"}
    files = [
        delivery
        | {
            "delivery_id": 1,
            "file_name": "sound.zip",
            "content": bytes(make_archive()),
        },
        delivery
        | {
            "delivery_id": 2,
            "file_name": "damaged.zip",
            "content": make_mislabelled_archive(),
        },
    ]
    input_dir = write_tables(tmp_path, extract_files=files)
    ledger = index_by_key(
        QUERIES["extract_file_ledger"](spark, input_dir), "delivery_id"
    )
    assert "unreadable" in tuple(ledger[2])
    assert QUERIES["refresh_visit_stores"](spark, input_dir).count() == 1


@pytest.mark.parametrize(
    "name",
    [
        "parse_zipped_extracts",
        "refresh_activity_stores",
        "preliminary_restatement",
        "stream_extract_ingest",
    ],
)
def test_load_completes_and_skips_corrupt_archives(spark, damage_in_every_feed, name):
    assert QUERIES[name](spark, damage_in_every_feed).collect() == []


def test_month_end_close_succeeds_with_corrupt_archives(spark, damage_in_every_feed):
    summary_rows = QUERIES["month_end_close"](spark, damage_in_every_feed).collect()
    assert {
        (row.admissions, row.discharges, row.patient_days) for row in summary_rows
    } == {(0, 0, 0)}
