"""Test that incremental merges and streaming jobs match a full recomputation."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from streetledger.jobs import changes, serving
from streetledger.jobs.update import PendingUpdate
from streetledger.model import DICTIONARIES, LOOKUPS_DDL
from streetledger.operators import scope, vectors
from streetledger.operators.sync import get_pending_archives
from streetledger.plans import relational
from streetledger.queries import streams
from streetledger.sources import parquet
from streetledger.sources.landing import TableLanding
from streetledger.streaming import lookups
from streetledger.streaming.replay import run_available_now
from tests import small_town
from tests.support import (
    to_multiset,
    collect_by_object_id,
    collect_object_ids,
    make_registry,
    table,
    write_dataset,
    to_xml,
)


@pytest.fixture(scope="module")
def town(spark):
    return make_registry(spark, small_town.tables())


def make_pending_update(spark, **records_by_table):
    """Stage a single-delta update of the small town registry with the given records per table."""
    rows = [
        {
            "file_name": "2_delta.zip",
            "member": f"{0 if name in DICTIONARIES else small_town.REGION}/AS_{name}_2.XML",
            "body": to_xml(*records),
        }
        for name, records in records_by_table.items()
    ]
    sync_state = [
        {"region": region, "version_sync": 1} for region in (0, small_town.REGION)
    ]
    releases = [{"version_id": 2, "gar_xml_delta_local_file": "2_delta.zip"}]
    pending_df = get_pending_archives(
        table(spark, "sync_state", sync_state), table(spark, "releases", releases)
    )
    return PendingUpdate.stage(
        TableLanding(table(spark, "landed_files", rows)), pending_df
    )


@pytest.fixture(scope="module")
def update(spark):
    """Reactivate street 10 and reassign the record of building 13 to an unknown object."""
    return make_pending_update(
        spark,
        reestr_objects=[{"objectid": 10, "levelid": 8, "isactive": 1}],
        houses=[{"id": 13, "objectid": 99, "housenum": "5", "isactive": 1}],
        rooms=[{"id": 7, "objectid": 7, "number": "Северный", "isactive": 1}],
        houses_params=[{"id": 3, "objectid": 5, "typeid": 5, "enddate": "2099-12-31"}],
    )


@pytest.fixture(scope="module")
def impact(town, update):
    return changes.Impact.of(update, town, town.table("scope_catalog"))


def test_small_update_is_limited_to_affected_branches(impact):
    assert (
        collect_object_ids(impact.old.objects)
        == collect_object_ids(impact.new.objects)
        == [*range(1, 9), 10, 11, 12, 13]
    )
    change_by_id = collect_by_object_id(changes.get_address_changes(impact), "change")
    assert change_by_id == {7: "changed", 10: "gained", 11: "changed", 13: "changed"}


def test_renamed_type_affects_only_branches_that_use_it(spark, town):
    type_update = make_pending_update(
        spark,
        apartment_types=[{"id": 2, "shortname": "пом", "name": "Квартира"}],
        room_types=[
            {"id": 1, "shortname": "ком.", "name": "Комната", "desc": "now described"}
        ],
    )
    impact = changes.Impact.of(type_update, town)
    assert collect_object_ids(impact.new.objects) == [*range(1, 8)]
    assert collect_by_object_id(changes.get_address_changes(impact), "change") == {
        6: "changed",
        7: "changed",
    }
    assert (
        collect_object_ids(
            changes.Impact.of(type_update, town, with_type_words=False).objectids
        )
        == []
    )


def test_merging_building_changes_matches_full_rebuild(town, update, impact, tmp_path):
    catalog = town.table("scope_catalog")
    as_of = date(2025, 1, 1)
    old_df, new_df = (
        scope.build_scoped_houses(
            scope.build_scoped_objects(catalog, registry), registry, as_of
        )
        for registry in (town, update.preview(town))
    )
    published = serving.publish_table(old_df, str(tmp_path / "houses"))
    for expected in ({5: "update", 11: "insert", 13: "delete"}, {}):
        changes_df = changes.refresh_houses(published, impact, catalog, as_of)
        assert collect_by_object_id(changes_df, "change") == expected
        assert to_multiset(published.read()) == to_multiset(new_df)
    published.merge(new_df.withColumn("is_deleted", F.lit(True)), ["objectid"])
    assert published.read().isEmpty()


def test_merging_index_changes_is_idempotent_and_matches_full_rebuild(
    town, update, impact, tmp_path, monkeypatch
):
    monkeypatch.setattr("streetledger.sources.parquet.LARGE_REGION_BYTES", 0)
    old_df, new_df = (
        vectors.build_index_entries(vectors.search_vectors(registry))
        for registry in (town, update.preview(town))
    )
    published = serving.publish_table(old_df, str(tmp_path / "index"), unique=None)
    for _ in range(2):
        merged_df = changes.refresh_index(published, impact)
        assert ("северный", 7, "D", "B", small_town.REGION) in to_multiset(merged_df)
        assert to_multiset(published.read()) == to_multiset(new_df)


@pytest.mark.parametrize(
    "sieve_words, large_region_bytes", [(16, 0), (1 << 20, 64 << 20)]
)
def test_large_merge_joins_only_candidate_rows(
    spark, tmp_path, monkeypatch, sieve_words, large_region_bytes
):
    joined_row_counts = []

    def skew_join_spy(stored_df, *args):
        joined_row_counts.append(stored_df.count())
        return relational.skew_join(stored_df, *args)

    monkeypatch.setattr(parquet, "skew_join", skew_join_spy)
    monkeypatch.setattr(parquet, "LARGE_REGION_BYTES", large_region_bytes)
    monkeypatch.setattr(relational, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(relational, "SIEVE_WORDS", sieve_words)
    df = spark.range(2050).selectExpr(
        "id AS objectid", "'old' AS value", "id % 2 AS region"
    )
    published = serving.publish_table(
        df.filter("objectid < 2000"), str(tmp_path / "table")
    )
    change_columns = {"value": F.lit("new"), "is_deleted": F.col("objectid") < 1960}
    published.merge(
        df.filter("objectid >= 1950").withColumns(change_columns), ["objectid"]
    )
    unchanged_rows = [(n, "old", n % 2) for n in range(1950)]
    assert to_multiset(published.read()) == to_multiset(
        unchanged_rows + [(n, "new", n % 2) for n in range(1960, 2050)]
    )
    assert 50 <= joined_row_counts[0] < 200


def test_out_of_order_delta_is_counted_but_does_not_overwrite(spark, tmp_path):
    def make_delta(version, day, **record):
        member = {
            "member": "7/AS_REESTR_OBJECTS_1.XML",
            "body": to_xml({"objectid": 1, **record}),
        }
        return {
            "file_name": f"{version}_delta.zip",
            "landed_at": datetime(2025, 3, day),
            **member,
        }

    landed_files = [
        make_delta(30, 1),
        make_delta(10, 9, isactive=1, updatedate="2025-03-09"),
        make_delta(40, 9, isactive="maybe"),
    ]
    data_dir = write_dataset(tmp_path, {"landed_files": landed_files})
    assert to_multiset(streams.stream_latest_registry(spark, data_dir)) == to_multiset(
        [(7, 1, 10, 30, 2, False, None)]
    )


def test_lookups_are_deduplicated_across_restarts(spark, town, tmp_path):
    object_lookup_df = lookups.build_object_lookup(town, town.table("scope_catalog"))
    input_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in ("inbox", "answers", "checkpoint")
    )
    first_batch = [{"lookup_id": 1, "objectid": 11}, {"lookup_id": 2}]
    for batch in (
        first_batch,
        first_batch,
        [
            *first_batch,
            {"lookup_id": 3, "picked_objectid": 1},
            {"lookup_id": 4, "objectid": 99},
        ],
    ):
        table(spark, "lookups", batch).write.parquet(input_path, mode="append")
        stream_df = spark.readStream.schema(LOOKUPS_DDL).parquet(input_path)
        run_available_now(
            lookups.answer_lookups(
                stream_df, object_lookup_df, output_path, checkpoint_path
            )
        )
    assert to_multiset(
        spark.read.parquet(output_path).select("lookup_id", "address", "in_scope")
    ) == to_multiset([(1, "д. 1", False), (3, "Тестовая обл.", True), (4, None, False)])
