"""Test the built-in queries against hand-computed results. All place names are fictional."""

from datetime import date, datetime

import pytest

from streetledger.queries import (
    addresses,
    archives,
    audits,
    hierarchy,
    objects,
    store,
    updates,
)
from tests import small_town
from tests.support import to_multiset, manifest, write_dataset, to_xml

CITY_ADDRESS = "Тестовая обл., Северный р-н, г. Приморск"


def year(number):
    return number and date(number, 1, 1)


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    selected_id_by_query = {
        "Приморск сад": 4,
        "Садовая 12": 5,
        "Садовая": 6,
        "Садовая 45": 99,
    }
    lookups = [
        {"lookup_id": index, "kind": "search", "asked_at": datetime(2025, 3, 1, index)}
        | {"query_text": query_text, "picked_objectid": selected_id}
        for index, (query_text, selected_id) in enumerate(selected_id_by_query.items())
    ]
    tables = small_town.tables() | {"lookups": lookups}
    return write_dataset(tmp_path_factory.mktemp("town"), tables)


@pytest.fixture(scope="module")
def chronicle(tmp_path_factory):
    """Write a dataset of historical address records.

    Town 1 is temporarily renamed, and street 2 is reparented out of it.
    Objects 3 and 4 merge into street 2.
    """
    records = [
        (1, 1, "Старск", 2000, 2005, 0, 2, False, False),
        (2, 1, "Старск", 2005, 2099, 1, 0, True, True),
        (3, 1, "Новск", 2010, 2012, 77, 2, False, False),
        (4, 2, "Речная", 2003, 2099, 0, 0, True, True),
        (5, 3, "Малая", None, 2001, 0, 6, True, False),
        (6, 4, "Кривая", 2004, 2002, 0, 4, True, False),
        (7, 5, "Лишняя", 2000, 2001, 0, 88, True, False),
    ]
    dated_records = [
        (*record[:3], *map(year, record[3:5]), *record[5:]) for record in records
    ]
    edges = [(1, 1, 0, 2000, 2099), (2, 2, 1, 2003, 2015)]
    edges += [(3, 2, 2, 2015, 2016), (4, 2, 9, 2016, 2030)]
    columns = (
        "id objectid name startdate enddate previd nextid isactual isactive".split()
    )
    tables = {
        "reestr_objects": [
            {"objectid": 1, "levelid": 5},
            {"objectid": 2, "levelid": 8},
        ],
        "addr_obj": [dict(zip(columns, record)) for record in dated_records] * 2,
        "adm_hierarchy": [
            {"id": edge_id, "objectid": child, "parentobjid": parent}
            | {"startdate": year(start), "enddate": year(end)}
            for edge_id, child, parent, start, end in edges
        ],
        "scope_catalog": [{"objectid": 1}, {"objectid": 3, "is_active": False}],
    }
    return write_dataset(tmp_path_factory.mktemp("chronicle"), tables)


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Write a dataset of landed full and delta archives.

    The watermark of region 2 predates the full archive, and region 7 has never been loaded.
    """

    def make_registry_record(objectid, isactive=1, levelid=9):
        return {"objectid": objectid, "levelid": levelid, "isactive": isactive}

    def make_param_record(record_id, value, end_date):
        return {
            "id": record_id,
            "objectid": 1,
            "typeid": 8,
            "value": value,
            "enddate": end_date,
        }

    edge = {"id": 1, "objectid": 1, "isactive": 1}
    files = {
        "20250314_full.zip": {
            "02/AS_REESTR_OBJECTS_1.XML": to_xml(
                make_registry_record(1),
                make_registry_record(2, 0),
                make_registry_record(10),
                make_registry_record(10),
            ),
            "02/AS_ROOMS_PARAMS_1.XML": to_xml(),
            "07/AS_REESTR_OBJECTS_1.XML": to_xml(
                make_registry_record("x"), make_registry_record(70)
            ),
        },
        "20250321_delta.zip": {
            "02/AS_REESTR_OBJECTS_2.XML": to_xml(
                make_registry_record(1),
                make_registry_record(2, 0),
                make_registry_record(4),
            ),
            "02/AS_STEADS_PARAMS_2.XML": to_xml(
                make_param_record(1, "a", "2030-01-01"),
                make_param_record(2, "b", "2099-01-01"),
            ),
            "02/AS_HOUSES_PARAMS_2.XML": to_xml(
                make_param_record(3, "not a building", "2099-01-01")
            ),
            "02/AS_MUN_HIERARCHY_2.XML": to_xml(edge),
        },
        "20250328_delta.zip": {
            "02/AS_REESTR_OBJECTS_3.XML": to_xml(
                make_registry_record(2), make_registry_record(4, levelid="")
            ),
            "02/AS_STEADS_PARAMS_3.XML": to_xml(
                make_param_record(2, "b", "2025-04-01")
            ),
            "02/AS_MUN_HIERARCHY_3.XML": to_xml(edge | {"id": 2}),
            "02/AS_CARPLACES_3.XML": to_xml(edge),
        },
        "20250314_delta.zip": {"version.txt": ""},
        "manifest.json": {"": manifest(20250314, 20250321, 20250328)},
    }
    common_fields = {"region": 2, "isactive": True}
    tables = {
        "landed_files": [
            {"file_name": file_name, "member": member, "body": body}
            for file_name, members in files.items()
            for member, body in members.items()
        ],
        "sync_state": [{"region": 2, "version_sync": 20250307}, {"region": 7}],
        "reestr_objects": [
            make_registry_record(objectid) | common_fields for objectid in (1, 2, 3)
        ],
        "adm_hierarchy": [edge | common_fields],
        "units": [edge | common_fields | {"source_table": "steads", "number": "14"}],
        "type_words": [{"source_table": "param_types", "id": 8, "name": "Кадастр"}],
    }
    return write_dataset(tmp_path_factory.mktemp("deliveries"), tables)


def test_city_buildings_excludes_buildings_disconnected_from_city(spark, town):
    assert to_multiset(addresses.city_buildings(spark, town)) == to_multiset(
        [
            (5, 3, "Приморск", f"{CITY_ADDRESS}, ул. Садовая, д. 12 к. 3 стр. 1", 1),
            (13, 3, "Приморск", f"{CITY_ADDRESS}, д. 5", 0),
        ]
    )


def test_subtree_counts(spark, town):
    assert to_multiset(hierarchy.subtree_counts(spark, town)) == to_multiset(
        [
            (1, 1, 5, 1, 2, 1, 1, 1, 6),
            (2, 2, 4, 1, 2, 1, 1, 1, 5),
            (3, 5, 3, 1, 2, 1, 1, 1, 4),
            (4, 8, 0, 1, 1, 1, 1, 1, 3),
            (12, 8, 0, 0, 1, 0, 0, 0, 1),
            (16, 8, 0, 0, 0, 0, 0, 0, 0),
        ]
    )


def test_path_and_integrity_audits(spark, town):
    assert to_multiset(hierarchy.path_audit(spark, town)) == to_multiset(
        [(11, "1.2.3.10.11", "11", "cut")]
    )
    assert to_multiset(audits.integrity_audit(spark, town)) == to_multiset(
        [(10, "retired_but_linked"), (12, "no_detail"), (15, "no_edge")]
    )


def test_object_history_is_ordered_by_date_not_record_links(spark, chronicle):
    history_df = objects.object_history(spark, chronicle)
    assert to_multiset(
        history_df.select("id", "record_no", "former_name", "status")
    ) == to_multiset(
        [
            (1, 1, None, "superseded"),
            (2, 2, "Старск", "active"),
            (3, 3, "Старск", "superseded"),
            (5, 1, None, "retired"),
        ]
    )


def test_successor_objects_and_history_audit(spark, chronicle):
    expected_successors = [(3, 2, 2), (4, 2, 1), (5, None, None)]
    assert to_multiset(objects.successor_objects(spark, chronicle)) == to_multiset(
        expected_successors
    )
    assert to_multiset(audits.history_audit(spark, chronicle)) == to_multiset(
        [
            (3, "dangling_prev", 1),
            (3, "overlap", 1),
            (6, "reversed", 4),
            (7, "dangling_next", 5),
        ]
    )


def test_address_history_handles_renames_reparenting_and_cycles(spark, chronicle):
    expected_periods = [
        (1, 1, 2000, 2010, "Старск"),
        (1, 2, 2010, 2012, "Новск"),
        (1, 3, 2012, 2099, "Старск"),
        (2, 1, 2003, 2010, "Старск, Речная"),
        (2, 2, 2010, 2012, "Новск, Речная"),
        (2, 3, 2012, 2015, "Старск, Речная"),
        (2, 4, 2016, 2030, "Речная"),
    ]
    assert to_multiset(addresses.address_history(spark, chronicle)) == to_multiset(
        (objectid, period_no, year(start), year(end), address)
        for objectid, period_no, start, end, address in expected_periods
    )
    assert to_multiset(
        addresses.addresses_as_of(spark, chronicle, year(2010))
    ) == to_multiset([(1, 0, "Новск"), (2, 1, "Новск, Речная")])


def test_columns_are_profiled_across_all_archives(spark, deliveries):
    profile_df = archives.discover_columns(spark, deliveries).filter(
        "attribute = 'LEVELID'"
    )
    assert to_multiset(profile_df) == to_multiset(
        [("reestr_objects", "LEVELID", 11, 10, 1, 20250314, 20250328)]
    )


def test_change_feed_compares_each_delta_with_previous_state(spark, deliveries):
    assert to_multiset(updates.delta_change_feed(spark, deliveries)) == to_multiset(
        [
            (2, 20250321, 1, "unchanged"),
            (2, 20250321, 2, "retired"),
            (2, 20250321, 4, "created"),
            (2, 20250328, 2, "revived"),
            (2, 20250328, 4, "changed"),
        ]
    )


def test_snapshot_reconciliation_classifies_mismatches(spark, deliveries):
    mismatches_df = archives.snapshot_reconcile(spark, deliveries).filter(
        "table_name = 'reestr_objects'"
    )
    assert to_multiset(mismatches_df.drop("table_name")) == to_multiset(
        [(2, 2, "differs"), (2, 3, "only_store"), (2, 10, "only_archive")]
    )


def test_land_plot_gets_only_unexpired_params_from_its_own_table(spark, deliveries):
    assert to_multiset(store.object_params(spark, deliveries)) == to_multiset(
        [(1, 8, 9, "steads_params", "Кадастр", "a", "14")]
    )


def test_sql_profile_includes_empty_tables_and_excludes_invalid_regions(
    spark, deliveries
):
    assert to_multiset(store.sql_tables(spark, deliveries)) == to_multiset(
        [
            ("reestr_objects", "isactive", 4, 4, 2, "false", "true"),
            ("reestr_objects", "levelid", 4, 4, 1, "9", "9"),
            ("reestr_objects", "objectid", 4, 4, 3, "1", "10"),
            ("reestr_objects", "region", 4, 4, 1, "2", "2"),
            ("rooms_params", "region", 0, 0, 0, None, None),
        ]
    )


def test_configured_store_loads_same_tables_for_all_commands(spark, deliveries):
    records = store.configure_store(spark, deliveries).collect()
    assert {(row.region, row.version_sync) for row in records} == {(2, 20250328)}
    keys_by_table = {
        "reestr_objects": [1, 2, 4, 10, 10],
        "mun_hierarchy": [1, 2],
        "houses_params": [3],
    }
    assert to_multiset(row[1:3] for row in records) == to_multiset(
        (name, key) for name in keys_by_table for key in keys_by_table[name]
    )
    assert "isactive=true|objectid=4" in [row.fields for row in records]
