"""Tests for reading manifests and zipped XML. All malformed inputs are synthetic."""

import json
import zipfile
from datetime import date
from xml.etree import ElementTree

import pytest
from pyspark.errors import AnalysisException, PythonException

from streetledger.jobs.archives import archive_to_addresses, export_region
from streetledger.model import STANDARD_LAYOUT
from streetledger.operators.members import select_members
from streetledger.operators.records import (
    summarize_archive_faults,
    validate_records,
    conform_records,
)
from streetledger.operators.schema import infer_schema
from streetledger.session import session_settings
from streetledger.sources import archive_io
from streetledger.sources.landing import TableLanding, ZipLanding
from streetledger.sources.manifest import read_manifest
from streetledger.sources.store import schema_to_layout
from tests.support import to_multiset, table, write_zip, to_xml

GUID = "0A1B2C3D-0000-4000-8000-00000000ABCD"
PLACES_XML = (
    '﻿<?xml version="1.0" encoding="utf-8"?>\r\n<ITEMS>\r\n  <!-- <ITEM ID="0" /> -->'
    '<ITEM ID="1" OBJECTID="007" NAME="СНТ &quot;Луч&quot; &amp;amp; д\'Ор&#10;\\ " PREVID="0" '
    f'OBJECTGUID="{GUID}" ISACTIVE="1" />\r\n'
    "  <ITEM ID='2' ObjectId='8' TYPENAME='' NAME='NULL' ISACTIVE='False' ENDDATE='2079-06-06'/>"
    "</ITEMS>"
)


@pytest.fixture
def landed(spark, tmp_path):
    def create_landing(members):
        write_zip(tmp_path / "100_full.zip", members)
        return ZipLanding(spark, str(tmp_path))

    return create_landing


def scan(landing):
    return landing.scan(select_members(landing.members()))


def test_members_are_routed_by_name_only(landed):
    routes = {
        "AS_HOUSE_TYPES_100_a.XML": (0, "house_types", True),
        "01/AS_HOUSES_100_a.XML": (1, "houses", True),
        "10/AS_HOUSES_PARAMS_100_a.XML": (10, "houses_params", True),
        "10/AS_HOUSE_TYPES_100_a.XML": (10, "house_types", False),
        "AS_HOUSES_100_a.XML": (0, "houses", False),
    }
    ignored = ["version.txt", "01/AS_STEADS_100.xml", "01/AS_MUN_HIERARCHY_100.XML"]
    ignored += ["old/AS_HOUSES_100.XML", "01/HOUSES_100.XML", "01/"]
    selected = select_members(
        landed(dict.fromkeys([*routes, *ignored], "")).members()
    ).collect()
    assert {
        row.member: (row.region, row.table_name, row.is_kept) for row in selected
    } == routes


def test_records_are_unescaped_once_and_cast_to_schema_types(landed):
    validated_df = validate_records(
        scan(landed({"61/AS_ADDR_OBJ_100_a.XML": PLACES_XML}))
    )
    columns = "objectid objectguid name typename enddate isactive region".split()
    assert to_multiset(
        conform_records(validated_df, STANDARD_LAYOUT["addr_obj"]).select(columns)
    ) == to_multiset(
        [
            (7, GUID.lower(), 'СНТ "Луч" &amp; д\'Ор\n\\ ', None, None, True, 61),
            (8, None, "NULL", None, date(2079, 6, 6), False, 61),
        ]
    )


def test_faults_are_counted_without_dropping_valid_records(landed):
    key = {"id": 1, "objectid": 1}
    bad_values = [{"level": text} for text in (" 1", "1.0", "1\n", "١", 2**63)]
    bad_values += [
        {"enddate": text}
        for text in ("2025-02-29", "2025-3-1", "0000-01-01", "2025-03-01T")
    ]
    bad_values += [{"isactive": "yes"}, {"objectguid": GUID[:-1]}]
    records = [
        key | {"level": -(2**63), "enddate": "1500-03-01"},
        *(key | bad for bad in bad_values),
    ]
    records += [{"id": 1}, {"id": "", "objectid": "x", "housenum": ""}]
    members = {
        "1/AS_ADDR_OBJ_1.XML": to_xml(*records),
        "1/AS_HOUSES_1.XML": to_xml(key)[:-3],
    }
    members |= {"1/AS_ROOMS_1.XML": "", "1/AS_STEADS_1.XML": "<ITEMS />"}
    validated_df = validate_records(scan(landed(members)))
    assert to_multiset(
        summarize_archive_faults(validated_df).select("table_name", "fault", "n")
    ) == to_multiset(
        [
            ("addr_obj", "bad_value", len(bad_values) + 1),
            ("addr_obj", "missing_key", 2),
            ("addr_obj", "unknown_attribute", 1),
            ("houses", "bad_xml", 1),
            ("rooms", "bad_xml", 1),
        ]
    )
    assert conform_records(validated_df, STANDARD_LAYOUT["addr_obj"]).count() == 1


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(archive_io, "BLOCK_BYTES", 1 << 16)
    monkeypatch.setattr(archive_io, "MAX_HELD_BYTES", 1 << 18)


@pytest.mark.parametrize(
    "obstacle", ["", "<!--" + '<ITEM ID="0" />' * 20_000 + "-->"], ids=len
)
def test_large_member_is_numbered_sequentially_and_rejected_if_truncated(
    landed, small_blocks, obstacle
):
    n_records = 2 * archive_io.BATCH_RECORDS + 5
    body = to_xml(
        *({"id": number, "housenum": "ж" * 40} for number in range(1, n_records + 1))
    )
    body = body.replace('<ITEM ID="900"', obstacle + '<ITEM ID="900"')
    scanned_df = scan(
        landed({"1/AS_HOUSES_1.XML": body, "2/AS_HOUSES_1.XML": body[:-1]})
    )
    in_order_count_expr = "count_if(record_no = attributes.ID)"
    assert to_multiset(
        scanned_df.filter("region = 1").selectExpr("count(*)", in_order_count_expr)
    ) == to_multiset([(n_records,) * 2])
    assert to_multiset(
        scanned_df.filter("region = 2").select("record_no", "is_malformed")
    ) == to_multiset([(None, True)])


def test_checksum_mismatch_marks_member_malformed(spark, tmp_path):
    path = tmp_path / "100_full.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("1/AS_HOUSES_1.XML", to_xml({"housenum": "11111"}))
    path.write_bytes(path.read_bytes().replace(b"11111", b"11112"))
    assert scan(ZipLanding(spark, str(tmp_path))).first().is_malformed


def test_unreadable_archive_raises_instead_of_returning_empty_release(spark, tmp_path):
    (tmp_path / "100_delta.zip").write_bytes(b"not a zip file")
    with pytest.raises(PythonException, match="BadZipFile"):
        ZipLanding(spark, str(tmp_path)).members().collect()


def test_packed_volumes_match_source_table_and_packing_is_idempotent(spark, tmp_path):
    rows = [
        {
            "file_name": f"{version}_delta.zip",
            "member": f"{region}/AS_ADDR_OBJ_1.XML",
            "body": body,
        }
        for version in (1, 2)
        for region, body in enumerate(
            [PLACES_XML, "", to_xml(), PLACES_XML[:-9], PLACES_XML], start=1
        )
    ]
    landing = TableLanding(table(spark, "landed_files", rows).repartition(3))
    columns = (
        "file_name",
        "member",
        "size",
        "record_no",
        "to_json(attributes)",
        "is_malformed",
    )
    for _ in range(2):
        packed = landing.pack(str(tmp_path / "with space"))
    assert to_multiset(scan(packed).selectExpr(*columns)) == to_multiset(
        scan(landing).selectExpr(*columns)
    )


def test_schema_is_inferred_from_names_and_unsafe_table_names_are_skipped(landed):
    members = {
        "AS_KINDS_1.XML": to_xml(
            {"id": 1, "validated": "x"}, {"desc": "", "width": "a", "isarchived": 0}
        ),
        "61/AS_ROOMS_1.XML": to_xml(),
        "61/AS_../../ELSEWHERE_1.XML": to_xml({"id": 1}),
    }
    schema = infer_schema(scan(landed(members)))
    assert to_multiset(
        schema.filter("table_name IN ('kinds', 'rooms')")
    ) == to_multiset(
        [
            ("kinds", "description", 1, "text", False),
            ("kinds", "id", 2, "bigint", False),
            ("kinds", "isarchived", 3, "boolean", False),
            ("kinds", "validated", 4, "date", False),
            ("kinds", "width", 5, "bigint", False),
            ("rooms", "region", 1, "int", True),
        ]
    )
    assert list(schema_to_layout(schema)) == ["kinds", "rooms"]


def test_export_round_trips_and_never_overwrites(landed, tmp_path):
    landing = landed(
        {
            "02/AS_MUN_HIERARCHY_1.XML": PLACES_XML,
            "21/AS_HOUSES_1.XML": to_xml({"id": 1}),
        }
    )
    output_dir = tmp_path / "export"
    export_region(landing, ["100_full.zip"], 2, str(output_dir))
    (part_file,) = output_dir.glob("table_name=*/part-*")
    assert part_file.parent.name == "table_name=mun_hierarchy"
    lines = part_file.read_text(encoding="utf-8").splitlines()
    source_items = ElementTree.fromstring(PLACES_XML.encode())
    assert [ElementTree.fromstring(line).items() for line in lines] == [
        item.items() for item in source_items
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        export_region(landing, ["100_full.zip"], 2, str(output_dir))


def test_export_preserves_record_order_of_oversized_member(
    spark, landed, small_blocks, tmp_path
):
    records = [{"id": number, "housenum": str(number**5)} for number in range(80_000)]
    members = {
        "2/AS_HOUSES_1_a.XML": to_xml(*records[:-9]),
        "2/AS_HOUSES_1_b.XML": to_xml(*records[-9:]),
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_region(landed(members), ["100_full.zip"], 2, str(tmp_path / "export"))
    part_files = sorted(tmp_path.glob("export/*/part-*"))
    lines = [line for path in part_files for line in path.read_text().splitlines()]
    assert len(part_files) > 1
    assert [int(ElementTree.fromstring(line).get("ID")) for line in lines] == [
        *range(80_000)
    ]


def test_archive_to_addresses_reports_faults_in_params_tables(spark, landed, tmp_path):
    landing = landed(
        {"2/AS_HOUSES_PARAMS_1.XML": to_xml({"id": 1, "objectid": 1, "typeid": "x"})}
    )
    archive_to_addresses(landing, ["100_full.zip"], str(tmp_path / "out"))
    faults_df = spark.read.parquet(str(tmp_path / "out/faults"))
    assert to_multiset(faults_df.select("table_name", "fault")) == to_multiset(
        [("houses_params", "bad_value")]
    )


def test_manifest_keeps_first_valid_entry_per_release(spark, tmp_path):
    entries = [
        {
            "VersionId": 3,
            "Date": "04.03.2025",
            "GarXMLDeltaURL": "first",
            "Other": {"a": [1]},
        },
        {"VersionId": 3, "Date": "05.03.2025", "GarXMLDeltaURL": "second"},
        *({"VersionId": version} for version in ("4", 4.5, None, [4], 2**70)),
        *(None, 7, {}),
        {"VersionId": 5, "Date": "2025-03-07", "GarXMLFullURL": ""},
        {"VersionId": 2**40, "Date": "31.02.2025"},
    ]
    path = tmp_path / "manifest.json"
    path.write_text(json.dumps(entries, indent=1), encoding="utf-8-sig")
    assert to_multiset(read_manifest(spark, str(path))) == to_multiset(
        [
            (3, date(2025, 3, 4), "first", None),
            (5, date(2025, 3, 7), None, ""),
            (2**40, None, None, None),
        ]
    )


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "[]",
        '[{"VersionId": 1}, {"Vers',
        '{"VersionId": 1}',
        '[{"VersionId": 1}] x',
    ],
)
def test_missing_or_malformed_manifest_returns_no_rows(spark, tmp_path, text):
    path = tmp_path / "manifest.json"
    if text is not None:
        path.write_text(text)
    assert read_manifest(spark, str(path)).isEmpty()
