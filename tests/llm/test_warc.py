import hashlib
import io
import random
from collections import Counter
from pathlib import Path

import pytest
import zstandard

from streetledger.llm import queries, warc, warc_format
from tests.llm.corpus import (
    frame,
    read_input_table,
    generate_text,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def expected_descriptions(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        original_id = min(
            (
                n
                for n, other_payload in payloads
                if other_payload == payload and n is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id not in (original_id, None)
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    rng = random.Random(7)
    html_template = (
        "<html><head><title>{}</title></head><nav>"
        + generate_text(rng, 80)
        + "</nav>{}</html>"
    )
    pages = [
        (n, f"https://example.org/{n}", html_template.format(n, generate_text(rng, 30)))
        for n in range(600)
    ]
    pages += [
        (1000 + n, f"https://example.org/copy/{n}", pages[5][2]) for n in range(300)
    ]
    # Inject line breaks and WARC record markers into the URL and body to try to break the parser.
    pages += [(-1, "http://x/\r\nWARC-Type: я", "\r\n\r\nWARC/1.1\r\n" * 20)]
    pages += [(None, None, pages[5][2])]
    pages += [
        (-2, None, None),
        (-3, "", ""),
        (-4, None, "я" * 50),
        (-5, None, "я" * 50),
    ]
    pages += [
        (-6, None, "x" * 99),
        (-7, None, "x" * 99),
        (-8, None, generate_text(rng, 500_000)),
    ]
    pages += [pages[5], pages[600]]
    folder = str(tmp_path_factory.mktemp("archives"))
    settings = warc.ArchiveSettings(file_bytes=40_000, sample_bytes=100_000)
    index_df = warc.write_archives(
        with_conflicting_columns(frame(spark, pages, PAGES_SCHEMA)),
        folder,
        settings=settings,
    )
    return pages, folder, index_df.collect()


def test_pages_round_trip_through_archive_folder(spark, archived):
    pages, folder, index_rows = archived
    assert len({row.path for row in index_rows}) > 3
    records_df = warc.read_archives(warc.list_archives(spark, folder))
    actual = Counter(map(tuple, warc.describe_payloads(records_df).collect()))
    assert actual == Counter(expected_descriptions(pages))
    assert (
        records_df.filter("page_id = -1").first().url
        == "http://x/%0D%0AWARC-Type:%20%D1%8F"
    )


def test_single_record_decompresses_with_embedded_dictionary(archived):
    size_with_dict = size_without_dict = 0
    for row in (row for row in archived[2] if row.page_id in range(100) and row.offset):
        data = Path(row.path.removeprefix("file:")).read_bytes()
        decompressor = warc_format.open_archive(io.BytesIO(data))
        record = decompressor.decompress(data[row.offset :][: row.length])
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"Page-ID: %d\r\n" % row.page_id in record
        )
        if data.startswith(b"\x5d\x2a\x4d\x18"):
            size_with_dict = size_with_dict + row.length
            size_without_dict = size_without_dict + len(zstandard.compress(record))
    assert 0 < size_with_dict < 0.6 * size_without_dict


def test_read_raises_on_truncated_file(archived):
    row = next(row for row in archived[2] if row.page_id == 50)
    data = Path(row.path.removeprefix("file:")).read_bytes()
    with pytest.raises(ValueError, match="inside a frame"):
        list(warc_format.read_archive(io.BytesIO(data[: row.offset + row.length - 9])))


def test_write_rejects_folder_with_existing_archives(spark, archived):
    with pytest.raises(FileExistsError):
        warc.write_archives(frame(spark, [], PAGES_SCHEMA), archived[1])


@pytest.mark.parametrize("pages", [[], [(1, "u", "too little for a dictionary")]])
def test_tiny_tables_round_trip(spark, tmp_path, pages):
    index_df = warc.write_archives(frame(spark, pages, PAGES_SCHEMA), str(tmp_path))
    records = warc.read_archives(index_df).collect()
    assert [(row.page_id, row.url, row.payload.decode()) for row in records] == pages


def test_dataset_pages_round_trip(spark, data_dir):
    expected = expected_descriptions(
        read_input_table(data_dir, "pages", "page_id", "url", "html")
    )
    actual = queries.archived_pages(spark, data_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
