"""Tests for the store lifecycle: initialization, full and delta loads, recovery and streaming."""

import os
import shutil
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from streetledger import cli, sql
from streetledger.jobs import admin, serving
from streetledger.jobs.update import PendingUpdate, update_store
from streetledger.operators import releases, sync
from streetledger.operators.deltas import apply_delta, replay_deltas
from streetledger.plans.relational import union_all
from streetledger.session import session_settings
from streetledger.sources import parquet
from streetledger.sources.landing import ZipLanding
from streetledger.sources.store import Store
from streetledger.streaming.replay import run_available_now
from streetledger.streaming.sync import sync_stream
from tests.support import (
    to_multiset,
    collect_object_ids,
    manifest,
    table,
    write_zip,
    to_xml,
)


def make_house_record(record_id, house_number, **fields):
    return {
        "id": record_id,
        "objectid": record_id,
        "housenum": house_number,
        "isactive": 1,
        **fields,
    }


ARCHIVES = {
    "100_full.zip": {
        "AS_HOUSE_TYPES_100.XML": to_xml({"id": 2, "name": "Дом"}),
        "AS_ROOM_TYPES_100.XML": to_xml({"id": 1, "name": "Комната"}),
        "61/AS_HOUSES_100.XML": to_xml(
            make_house_record(1, "12", startdate="1500-01-01"),
            make_house_record(2, "14"),
        ),
        "61/AS_REESTR_OBJECTS_100.XML": to_xml(
            {"objectid": 1, "levelid": 10, "isactive": 1}
        ),
        "61/AS_ADM_HIERARCHY_100.XML": to_xml({"id": 1, "objectid": 1, "isactive": 1}),
        "61/AS_STEADS_PARAMS_100.XML": to_xml({"id": 1, "value": "007"}),
        "01/AS_HOUSES_100.XML": to_xml(make_house_record(2, "99")),
    },
    "110_delta.zip": {
        "AS_HOUSE_TYPES_110.XML": to_xml({"id": 3, "name": "Гараж"}),
        "61/AS_HOUSES_110.XML": to_xml(
            make_house_record(2, "14б"), make_house_record(3, "14а")
        ),
        "61/AS_NOVELTIES_110.XML": to_xml({"id": 1}),
    },
    "120_delta.zip": {
        "AS_ROOM_TYPES_120.XML": to_xml(),
        "61/AS_HOUSES_120.XML": to_xml(
            make_house_record(3, ""),
            make_house_record(4, "7"),
            make_house_record(4, "7"),
        ),
    },
}
INITIAL_HOUSES = [(1, 2, "99"), (61, 1, "12"), (61, 2, "14")]
FINAL_HOUSES = [
    (1, 2, "99"),
    (61, 1, "12"),
    (61, 2, "14б"),
    (61, 3, None),
    (61, 4, "7"),
    (61, 4, "7"),
]


class SyncWorkspace:
    """Test workspace with a store and a landing folder under one root directory."""

    def __init__(self, spark, root: Path):
        self.root = root
        self.store = Store(spark, str(root / "store"))
        self.landing = ZipLanding(spark, str(root / "landing"))

    def land(self, *archive_names, extra=None):
        for archive_name in archive_names:
            write_zip(
                self.root / "landing" / archive_name,
                ARCHIVES[archive_name] | (extra or {}),
            )

    def update(self, **options):
        return update_store(self.store, self.landing, **options)

    def houses(self):
        return to_multiset(self.store.read("houses").select("region", "id", "housenum"))

    def watermarks(self):
        return dict(self.store.sync_state().collect())

    def files(self, folder="store"):
        return sorted((self.root / folder).rglob("*"))


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    workspace = SyncWorkspace(spark, tmp_path_factory.mktemp("site"))
    (workspace.root / "landing").mkdir()
    (workspace.root / "landing/manifest.json").write_text(manifest(100, 110, 120))
    workspace.land("100_full.zip")
    admin.init_store(workspace.store, workspace.landing, sample_region=61)
    for region in (61, 1, 61):
        admin.add_region(workspace.store, region)
    workspace.update()
    return workspace.root


@pytest.fixture
def site(spark, loaded_once, tmp_path):
    """Return a workspace with regions 1 and 61 at release 100 and no deltas landed."""
    return SyncWorkspace(spark, shutil.copytree(loaded_once, tmp_path / "site"))


def test_initial_load_populates_all_tables_in_inferred_schema(site):
    assert site.houses() == to_multiset(INITIAL_HOUSES)
    assert to_multiset(site.store.read("steads_params")) == to_multiset(
        [(1, "007", 61)]
    )
    assert to_multiset(site.store.sync_state()) == to_multiset(
        [(0, 100), (1, 100), (61, 100)]
    )


def test_repeated_init_and_update_write_nothing(site):
    files_before = site.files()
    admin.init_store(site.store, site.landing, sample_region=61)
    assert site.update().plan == []
    assert site.files() == files_before


@pytest.mark.parametrize("large_region", [0, parquet.LARGE_REGION_BYTES])
def test_deltas_upsert_by_key_and_overwrite_lookup_tables(
    spark, site, tmp_path, monkeypatch, large_region
):
    monkeypatch.setattr(parquet, "LARGE_REGION_BYTES", large_region)
    region_1_files = site.files("store/tables/houses/region=1")
    site.land("110_delta.zip", "120_delta.zip")
    site.update(report_folder=str(tmp_path / "reports"))
    assert site.houses() == to_multiset(FINAL_HOUSES)
    assert to_multiset(site.store.read("house_types")) == to_multiset([(3, "Гараж")])
    assert site.store.read("room_types").isEmpty()
    assert site.watermarks() == {0: 120, 1: 120, 61: 120}
    assert site.files("store/tables/houses/region=1") == region_1_files
    skipped_df = spark.read.parquet(str(tmp_path / "reports/skipped_members"))
    assert to_multiset(skipped_df.select("table_name")) == to_multiset([("novelties",)])


def test_large_delta_joins_only_rows_with_matching_keys(site, monkeypatch):
    joined_keys = []

    def replay_deltas_spy(base_df, *args):
        joined_keys.append(to_multiset(base_df.select("region", "id")))
        return replay_deltas(base_df, *args)

    monkeypatch.setattr("streetledger.plans.relational.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("streetledger.jobs.update.replay_deltas", replay_deltas_spy)
    site.land("110_delta.zip", "120_delta.zip")
    site.update()
    assert site.houses() == to_multiset(FINAL_HOUSES)
    assert joined_keys == [to_multiset([(61, 2)])]


def test_invalid_record_blocks_all_updates_for_its_region_only(site):
    site.land(
        "110_delta.zip", extra={"61/AS_STEADS_PARAMS_110.XML": to_xml({"id": "x"})}
    )
    site.land("120_delta.zip")
    reports = site.update().reports()
    assert site.houses() == to_multiset(INITIAL_HOUSES)
    assert site.watermarks() == {0: 120, 1: 120, 61: 100}
    assert to_multiset(
        reports["obstacles"].select("region", "version_id", "obstacle")
    ) == to_multiset([(61, 110, "faulty")])


def test_truncated_archive_allows_earlier_releases_and_reports_are_appended(
    spark, site
):
    site.land("110_delta.zip", "120_delta.zip")
    archive_path = site.root / "landing/120_delta.zip"
    report_dir = str(site.root / "reports")
    archive_path.write_bytes(archive_path.read_bytes()[:-30])
    site.update(report_folder=report_dir)
    assert site.watermarks() == {0: 110, 1: 110, 61: 110}
    site.land("120_delta.zip")
    site.update(report_folder=report_dir)
    assert site.houses() == to_multiset(FINAL_HOUSES)
    obstacles_df = spark.read.parquet(f"{report_dir}/obstacles")
    obstacles_df = obstacles_df.select("region", "version_id", "obstacle")
    assert to_multiset(obstacles_df) == to_multiset(
        (region, 120, "faulty") for region in (0, 1, 61)
    )
    assert (
        spark.read.parquet(f"{report_dir}/loaded_records")
        .select("run")
        .distinct()
        .count()
        == 2
    )


def test_all_commands_use_persisted_skip_list(spark, site):
    def land_with_hierarchy(archive_name, version):
        edge_xml = to_xml({"id": version, "objectid": 1})
        site.land(archive_name, extra={f"61/AS_MUN_HIERARCHY_{version}.XML": edge_xml})

    path_args = ["--store", site.store.root, "--landing", site.landing.folder]
    catalog_path = str(site.root / "catalog")
    table(spark, "scope_catalog", []).write.parquet(catalog_path)
    land_with_hierarchy("100_full.zip", 100)
    cli.main(["init", *path_args, "--region", "61", "--skip", "STEADS"])
    land_with_hierarchy("110_delta.zip", 110)
    cli.main(
        [
            "nightly",
            *path_args,
            "--catalog",
            catalog_path,
            "--serving",
            str(site.root / "serving"),
        ]
    )
    land_with_hierarchy("120_delta.zip", 120)
    cli.main(["follow", *path_args])
    store = Store(spark, site.store.root)
    assert to_multiset(store.read("mun_hierarchy").select("id")) == to_multiset(
        [(100,), (110,), (120,)]
    )
    assert "steads_params" not in store.layout


def test_tables_empty_in_sample_region_are_loaded_or_block_their_region(spark, site):
    extra_members = {
        "61/AS_CARPLACES_100.XML": to_xml(),
        "61/AS_FENCES_100.XML": to_xml(),
        "61/AS_NOTES_100.XML": to_xml({"text": "no id"}),
        "01/AS_CARPLACES_100.XML": to_xml({"id": 5, "objectid": 5, "number": "007"}),
        "07/AS_FENCES_100.XML": to_xml({"id": 1}),
    }
    site.land("100_full.zip", extra=extra_members)
    site.land(
        "110_delta.zip",
        extra={"61/AS_NOTES_110.XML": to_xml({"text": "replaces what?"})},
    )
    admin.init_store(site.store, site.landing, sample_region=61)
    admin.add_region(site.store, 7)
    site.update()
    assert site.watermarks() == {0: 110, 1: 110, 7: None, 61: 100}
    sql.register_store(site.store)
    assert to_multiset(
        spark.sql("SELECT number, region FROM carplaces")
    ) == to_multiset([("007", 1)])
    assert to_multiset(spark.sql("SELECT * FROM notes")) == to_multiset([("no id", 61)])
    assert spark.sql("SELECT region FROM fences").isEmpty()


def test_failed_overwrite_preserves_lookup_table(site):
    rows_before = to_multiset(site.store.read("house_types"))
    error_col = F.raise_error("lost").cast("string")
    failing_df = site.store.read("house_types").withColumn("name", error_col)
    with pytest.raises(PySparkException, match="lost"):
        site.store.write("house_types", failing_df)
    assert to_multiset(site.store.read("house_types")) == rows_before


def test_failed_update_keeps_watermarks_and_can_be_retried(site, monkeypatch):
    original_write_table = PendingUpdate.write_table

    def fail_on_one_table(update, store, table_name):
        if table_name == "house_types":
            raise OSError("storage went away")
        original_write_table(update, store, table_name)

    site.land("110_delta.zip", "120_delta.zip")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PendingUpdate, "write_table", fail_on_one_table)
        site.update()
    assert site.watermarks() == {0: 100, 1: 100, 61: 100}
    site.update()
    assert site.houses() == to_multiset(FINAL_HOUSES)


def test_recovers_staged_partitions_after_interrupted_swap(site):
    for table_name, partition in (("houses", "region=61"), ("room_types", "region=0")):
        table_dir = site.root / "store/tables" / table_name
        staging_dir = table_dir / f"{parquet.STAGING_PREFIX}interrupted"
        staging_dir.mkdir()
        (table_dir / partition).rename(staging_dir / partition)
    site.update()
    assert to_multiset(site.store.read("room_types")) == to_multiset([(1, "Комната")])
    site.land("110_delta.zip", "120_delta.zip")
    site.update()
    assert site.houses() == to_multiset(FINAL_HOUSES)


def test_schema_change_reloads_regions_and_drops_data_missing_from_archive(site):
    (site.root / "landing/manifest.json").write_text(manifest(130))
    write_zip(
        site.root / "landing/130_full.zip",
        {"61/AS_HOUSES_130.XML": to_xml(make_house_record(9, "9", floors=5))},
    )
    admin.init_store(site.store, site.landing, sample_region=61)
    site.update()
    assert to_multiset(
        site.store.read("houses").select("region", "id", "floors")
    ) == to_multiset([(61, 9, "5")])


def test_drop_region_matches_exact_region_code(site):
    region_61_files = site.files("store/tables/houses/region=61")
    for region in (1, 6):
        admin.drop_region(site.store, region)
    assert site.houses() == to_multiset(INITIAL_HOUSES[1:])
    assert site.watermarks() == {0: 100, 61: 100}
    assert site.files("store/tables/houses/region=61") == region_61_files


def test_region_commands_reject_invalid_arguments(spark, site, tmp_path):
    with pytest.raises(ValueError):
        admin.drop_region(site.store, 0)
    with pytest.raises(FileNotFoundError):
        admin.drop_region(Store(spark, str(tmp_path / "elsewhere")), 1)


def test_in_place_compaction_removes_only_duplicates(site):
    site.land("110_delta.zip", "120_delta.zip")
    site.update()
    admin.compact_store(site.store)
    assert site.houses() == to_multiset(set(FINAL_HOUSES))
    assert to_multiset(site.store.read("house_types")) == to_multiset([(3, "Гараж")])


def test_uncommitted_watermark_revision_is_ignored(site):
    (site.root / "store/control/sync_state/00000099/_temporary").mkdir(parents=True)
    admin.add_region(site.store, 7)
    assert site.watermarks() == {0: 100, 1: 100, 61: 100, 7: None}


def test_stream_defers_out_of_order_delta_until_predecessor_arrives(spark, site):
    def run_stream():
        # The 1-byte limit makes the stream fail if it reads the binaryFile content column.
        with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
            run_available_now(
                sync_stream(
                    site.store, site.landing.folder, str(site.root / "checkpoint")
                )
            )

    site.land("120_delta.zip")
    run_stream()
    assert site.houses() == to_multiset(INITIAL_HOUSES)
    site.land("110_delta.zip")
    # Simulate a timestamp-preserving copy: the late file looks older than files already seen.
    os.utime(site.root / "landing/110_delta.zip", (86_400, 86_400))
    run_stream()
    assert site.houses() == to_multiset(FINAL_HOUSES)
    assert site.watermarks() == {0: 120, 1: 120, 61: 120}


def test_nightly_job_refreshes_only_when_watermarks_advance(spark, site):
    catalog_df = table(spark, "scope_catalog", [{"objectid": 1}])
    serving_dir = str(site.root / "serving")

    def run_nightly_job():
        return serving.update_and_refresh(
            site.store, site.landing, catalog_df, serving_dir, date(2025, 1, 1)
        )

    site.land("110_delta.zip")
    assert run_nightly_job()
    assert collect_object_ids(spark.read.parquet(f"{serving_dir}/gar_houses")) == [1]
    assert spark.read.parquet(f"{serving_dir}/gar_rooms").isEmpty()
    published_files = site.files("serving")
    assert not run_nightly_job()
    assert site.files("serving") == published_files


def test_command_line(spark, site, capsys):
    store_args = ["--store", site.store.root]
    landing_args = ["--landing", site.landing.folder]
    site.land("110_delta.zip")
    cli.main(["releases", *store_args, *landing_args])
    releases_output = capsys.readouterr().out
    assert "|120 " in releases_output and "|110 " not in releases_output
    cli.main(["update", *store_args, *landing_args, "--regions", "61"])
    assert site.watermarks() == {0: 100, 1: 100, 61: 110}
    assert "releases_behind" in capsys.readouterr().out
    statement_args = ["--statement", "SELECT value FROM steads_params"]
    cli.main(
        ["query", *store_args, *statement_args, "--out", str(site.root / "values")]
    )
    assert to_multiset(spark.read.parquet(str(site.root / "values"))) == to_multiset(
        [("007",)]
    )
    registry_record = {"objectid": 1, "levelid": 10, "isactive": 1, "changeid": 7}
    site.land(
        "100_full.zip", extra={"61/AS_REESTR_OBJECTS_100.XML": to_xml(registry_record)}
    )
    cli.main(
        [
            "addresses",
            *landing_args,
            "--archive",
            "100_full.zip",
            "--out",
            str(site.root / "out"),
        ]
    )
    assert to_multiset(
        spark.read.parquet(str(site.root / "out/addresses"))
    ) == to_multiset([(1, "12", 61)])


def test_only_loaded_regions_advance_without_full_archive(spark):
    state_df = table(
        spark,
        "sync_state",
        [
            {"region": 1},
            {"region": 2, "version_sync": 5},
            {"region": 3, "version_sync": 6},
        ],
    )
    releases_df = table(
        spark,
        "releases",
        [
            {"version_id": 5},
            {"version_id": 6, "gar_xml_delta_local_file": "6_delta.zip"},
        ],
    )
    steps_df = sync.flag_blocked_steps(sync.get_pending_archives(state_df, releases_df))
    assert to_multiset(sync.advance_watermarks(state_df, steps_df)) == to_multiset(
        [
            (1, None, None, 0, None, "missing"),
            (2, 5, 6, 1, None, None),
            (3, 6, 6, 0, None, None),
        ]
    )
    assert to_multiset(
        releases.with_archive_availability(releases_df).select("version_id", "needed")
    ) == to_multiset([(5, None), (6, "full")])
    assert to_multiset(
        releases.find_stale_regions(state_df, releases_df)
    ) == to_multiset([(1, None), (2, 5)])


house_rows = st.lists(
    st.fixed_dictionaries(
        {
            "region": st.integers(1, 2),
            "id": st.integers(1, 4),
            "housenum": st.none() | st.text("12", max_size=2),
        }
    ),
    min_size=2,
    max_size=6,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(base=house_rows, deltas=st.lists(house_rows, min_size=2, max_size=3))
def test_batch_replay_matches_sequential_idempotent_upserts(spark, base, deltas):
    expected, sequential_df = base, table(spark, "houses", base)
    for delta in [*deltas, deltas[-1]]:
        keys = {(row["region"], row["id"]) for row in delta}
        expected = [
            row for row in expected if (row["region"], row["id"]) not in keys
        ] + delta
        sequential_df = apply_delta(sequential_df, table(spark, "houses", delta), "id")
    versioned_deltas_df = union_all(
        table(spark, "houses", delta).withColumn("version_id", F.lit(version))
        for version, delta in enumerate(deltas)
    )
    replayed_df = replay_deltas(
        table(spark, "houses", base), versioned_deltas_df, "id"
    ).drop("from_version")
    assert (
        to_multiset(replayed_df)
        == to_multiset(sequential_df)
        == to_multiset(table(spark, "houses", expected))
    )
