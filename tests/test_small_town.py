"""Example-based tests of addresses, hierarchy traversal, scope and search on a small registry."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from streetledger.functions.text import abbreviate
from streetledger.jobs.serving import publish_table, refresh_serving
from streetledger.operators import addresses, hierarchy, scope, vectors
from streetledger.operators.audits import check_constraints
from streetledger.operators.buildings import filter_apartment_buildings
from streetledger.operators.scope import build_scoped_objects
from streetledger.plans.scratch import materialize
from streetledger.sources.store import Store
from streetledger.sql import (
    publish_functions,
    register_functions,
    register_published_functions,
    register_serving_tables,
    register_tables,
)
from tests import small_town
from tests.support import (
    to_multiset,
    collect_by_object_id,
    collect_object_ids,
    make_registry,
    table,
)

AS_OF_DATE = date(2025, 1, 1)

# Labels of room 7 and its ancestors, root first, and the slice that each address format includes.
ROOM_LABELS = {
    True: "Тестовая обл.|Северный р-н|г. Приморск|ул. Садовая|д. 12 к. 3 стр. 1|кв. 45|ком. 2",
    False: (
        "Тестовая область|Северный район|город Приморск|улица Садовая"
        "|дом 12 корпус 3 строение 1|квартира 45|комната 2"
    ),
    None: "Тестовая|Северный|Приморск|Садовая|12 3 1|45|2",
}
LABEL_RANGE_BY_FORMAT = {
    1: (0, 7),
    2: (2, 7),
    3: (3, 7),
    4: (0, 3),
    5: (0, 2),
    6: (2, 3),
    7: (3, 4),
    8: (4, 7),
    9: (6, 7),
}
ROOM_TSVECTOR = (
    "2:1B 45:2B 12:3A 3:4A 1:5A садовая:6A приморск:7C северный:8D тестовая:9D"
)


def expected_room_address(address_format, abbr):
    return ", ".join(
        ROOM_LABELS[abbr].split("|")[slice(*LABEL_RANGE_BY_FORMAT[address_format])]
    )


@pytest.fixture(scope="module")
def town(spark):
    return make_registry(spark, small_town.tables())


@pytest.fixture(scope="module")
def town_vectors(town):
    return materialize(vectors.search_vectors(town))


@pytest.fixture(scope="module")
def sql(spark, town):
    register_tables(town)
    register_functions(town)
    return lambda query: [tuple(row) for row in spark.sql(query).collect()]


def make_lookups_df(spark, *texts):
    return table(
        spark,
        "lookups",
        [{"lookup_id": i, "query_text": text} for i, text in enumerate(texts)],
    )


def test_abbreviation_dot_is_case_sensitive(spark):
    expected = {
        "ул": "ул.",
        "д.": "д.",
        "р-н": "р-н",
        "край": "край",
        "Край": "Край.",
        "лесопарк": "лесопарк",
    }
    row = (
        spark.range(1)
        .select(*[abbreviate(F.lit(text)) for text in (*expected, None)])
        .first()
    )
    assert list(row) == [*expected.values(), None]


def test_full_addresses_skip_missing_labels_and_stop_at_missing_ancestors(town):
    address_by_id = collect_by_object_id(addresses.format_addresses(town), "address")
    city = "Тестовая обл., Северный р-н, г. Приморск"
    assert address_by_id[7] == expected_room_address(1, True)
    assert address_by_id[8] == f"{city}, ул. Садовая, д. 12 к. 3 стр. 1, 007"
    assert address_by_id[11] == "д. 1"
    assert address_by_id[13] == f"{city}, д. 5"
    assert address_by_id[14] == f"{city}, unknown levelid: 15 for objectid: 14"
    assert address_by_id[16] == f"{city}, Новый"
    assert address_by_id[10] is None and address_by_id[15] is None


@pytest.mark.parametrize(("address_format", "abbr"), [(3, False), (4, None), (9, True)])
def test_format_addresses_applies_requested_format(town, address_format, abbr):
    formatted_df = addresses.format_addresses(town, address_format, abbr)
    assert collect_by_object_id(formatted_df, "address")[7] == expected_room_address(
        address_format, abbr
    )


@pytest.mark.parametrize("address_format", [0, 10, None])
def test_format_addresses_rejects_unknown_format(town, address_format):
    with pytest.raises(ValueError, match="unknown address format"):
        addresses.format_addresses(town, address_format)


def test_lookups_resolve_in_every_format_and_abbreviation_mode(spark, town):
    expected = [
        (7, code, abbr, expected_room_address(code, abbr), "ok")
        for code in LABEL_RANGE_BY_FORMAT
        for abbr in ROOM_LABELS
    ]
    expected += [
        (3, 8, True, None, "empty"),
        (10, 1, True, None, "not_found"),
        (None, 1, True, None, "not_found"),
        (7, None, True, None, "bad_format"),
        (99, 10, True, None, "bad_format"),
    ]
    ddl = "objectid bigint, address_format int, abbr boolean"
    lookups_df = spark.createDataFrame([row[:3] for row in expected], ddl)
    assert to_multiset(
        addresses.resolve_address_lookups(lookups_df, town)
    ) == to_multiset(expected)


def test_edge_traversal_passes_through_inactive_objects(spark, town):
    def make_seeds_df(*objectids):
        return table(
            spark, "scope_catalog", [{"objectid": objectid} for objectid in objectids]
        )

    assert collect_object_ids(
        hierarchy.find_descendants(make_seeds_df(3, 10), town)
    ) == [*range(3, 15), 16]
    ancestor_pairs = [(11, objectid) for objectid in (1, 2, 3, 10, 11)]
    assert to_multiset(
        hierarchy.find_ancestors(make_seeds_df(11, 15, None), town)
    ) == to_multiset([*ancestor_pairs, (15, 15)])


def test_objects_under_name_include_former_children(town):
    descendants_df = hierarchy.find_objects_under_name(town, "Приморск")
    assert collect_object_ids(descendants_df) == [*range(4, 17)]
    assert collect_object_ids(filter_apartment_buildings(descendants_df, town)) == [
        5,
        5,
    ]


def test_refresh_overwrites_serving_tables_even_with_empty_results(
    spark, town, tmp_path
):
    catalog = town.table("scope_catalog")
    tables = refresh_serving(town, catalog, str(tmp_path), AS_OF_DATE)
    assert {name: collect_object_ids(df) for name, df in tables.items()} == {
        "gar_reestr_objects": [1, 3, 4, 5, 6, 7, 8, 9, 12, 13, 14, 16],
        "gar_addresses": [1, 3, 4, 16],
        "gar_houses": [5, 13],
        "gar_steads": [9],
        "gar_apartments": [6],
        "gar_rooms": [7],
        "gar_carplaces": [8],
    }
    register_serving_tables(spark, str(tmp_path))
    house = spark.sql("SELECT * FROM gar_houses WHERE objectid = 5").first()
    assert (house.apartmentbuilding, house.cadastrnum, house.postindex) == (
        "1",
        None,
        "347901",
    )
    assert house.housetype == "дом"

    plot_only_catalog = table(spark, "scope_catalog", [{"objectid": 9}])
    tables = refresh_serving(town, plot_only_catalog, str(tmp_path), AS_OF_DATE)
    assert collect_object_ids(tables["gar_reestr_objects"]) == [1, 2, 3, 4, 9]
    assert (
        collect_object_ids(tables["gar_houses"])
        == collect_object_ids(tables["gar_rooms"])
        == []
    )


def test_control_table_constraint_violations_are_reported(spark, town):
    entry = {"objectid": 3, "name": "city", "is_active": True}
    catalog = table(spark, "scope_catalog", [entry, entry, {"objectid": 4}])
    releases = table(spark, "releases", [{"version_id": 1}] * 2)
    sync_state = table(
        spark, "sync_state", [{"region": 0}, {"region": 61, "version_sync": 2}]
    )
    assert to_multiset(
        check_constraints(town, catalog, releases, sync_state)
    ) == to_multiset(
        [
            ("unique_entry", "3", 2),
            ("complete_entry", "4", 1),
            ("unique_version", "1", 2),
            ("known_version", "2", 1),
        ]
    )


def test_publishing_duplicate_keys_fails_and_preserves_existing_table(town, tmp_path):
    published = publish_table(town.objects, str(tmp_path / "table"))
    with pytest.raises(ValueError, match="objectid"):
        publish_table(town.objects.union(town.objects), str(tmp_path / "table"))
    assert to_multiset(published.read()) == to_multiset(town.objects)


def test_labels_are_computed_only_for_scoped_objects_and_their_ancestors(
    spark, town, monkeypatch
):
    labelled_ids = []
    original_object_labels = addresses.object_labels

    def object_labels_spy(details_df, *args):
        labelled_ids.append(collect_object_ids(details_df))
        return original_object_labels(details_df, *args)

    monkeypatch.setattr(addresses, "object_labels", object_labels_spy)
    catalog = table(
        spark, "scope_catalog", [{"objectid": 6}, {"objectid": 2, "is_active": False}]
    )
    address_by_id = collect_by_object_id(
        build_scoped_objects(catalog, town), "full_address"
    )
    assert sorted(address_by_id) == [1, 3, 4, 5, 6, 7] and address_by_id[
        7
    ] == expected_room_address(1, True)
    addresses.resolve_addresses(hierarchy.find_objects_under_name(town, "Пустая"), town)
    assert labelled_ids == [[*range(1, 8)], [1, 2, 3, 12, 13]]


def test_serving_traverses_without_guids_and_joins_records_only_once(town, monkeypatch):
    traversed_dtypes = []
    original_scope_with_chains = scope.scope_with_chains

    def scope_with_chains_spy(flagged_df):
        traversed_dtypes.extend(dict(flagged_df.dtypes).values())
        return original_scope_with_chains(flagged_df)

    monkeypatch.setattr(scope, "scope_with_chains", scope_with_chains_spy)
    scoped_df = materialize(build_scoped_objects(town.table("scope_catalog"), town))
    assert (
        collect_by_object_id(scoped_df, "objectguid").items()
        <= collect_by_object_id(town.objects, "objectguid").items()
    )
    assert traversed_dtypes and "string" not in traversed_dtypes
    houses_df = scope.build_scoped_houses(scoped_df, town, AS_OF_DATE)
    assert collect_object_ids(houses_df) == [5, 13]
    assert "LeftSemi" not in houses_df._jdf.queryExecution().optimizedPlan().toString()


def test_directory_with_unmanaged_files_is_never_overwritten(spark, town, tmp_path):
    town.houses.write.parquet(str(tmp_path / "theirs"), partitionBy="region")
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError):
        publish_table(town.objects, str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        Store.create(spark, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_search_vectors_stop_at_unnamed_ancestor(town_vectors):
    vector_by_id = collect_by_object_id(
        town_vectors.withColumn("text", vectors.format_vector()), "text"
    )
    assert (vector_by_id[7], vector_by_id[12], vector_by_id[13]) == (
        ROOM_TSVECTOR,
        None,
        "5:1A",
    )


def test_sql_address_supports_defaults_and_column_arguments(sql):
    assert sql(
        "SELECT adm_address(7), adm_address(7, 3), adm_address(7, 2, NULL), adm_address(99)"
    ) == [
        (
            expected_room_address(1, True),
            expected_room_address(3, True),
            expected_room_address(2, None),
            None,
        )
    ]
    by_format = sql(
        "SELECT id, adm_address(7, CAST(id AS INT), false) FROM range(1, 10)"
    )
    assert dict(by_format) == {
        code: expected_room_address(code, False) for code in LABEL_RANGE_BY_FORMAT
    }
    assert sql("SELECT adm_address(objectid, 9) FROM steads") == [("14",)]


def test_sql_address_rejects_unknown_format(sql):
    with pytest.raises(PySparkException, match="unknown address format 10"):
        sql("SELECT adm_address(7, 10)")


def test_sql_hierarchy_and_search_functions(sql):
    assert sql("SELECT abbr_dot_add('ул'), adm_address_tsvector(7)") == [
        ("ул.", ROOM_TSVECTOR)
    ]
    assert sorted(sql("SELECT * FROM adm_getallchildobjectid(5)")) == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    assert sql(
        "SELECT count(*) FROM rooms, LATERAL adm_getallparentobjectid(rooms.objectid)"
    ) == [(7,)]
    expected_by_pair = {
        (7, 3): True,
        (7, 1): True,
        (15, 4): True,
        (3, 7): False,
        (7, 7): False,
        (99, 1): False,
    }
    results = sql(
        f"SELECT a, b, adm_isparent(a, b) FROM VALUES {', '.join(map(str, expected_by_pair))} pair(a, b)"
    )
    assert {(a, b): is_parent for a, b, is_parent in results} == expected_by_pair


def test_new_session_registers_latest_published_functions_without_spark_job(
    spark, town, tmp_path
):
    def create_session():
        session = spark.newSession()
        get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
        job_ids_before = set(get_job_ids())
        register_published_functions(session, str(tmp_path))
        assert set(get_job_ids()) <= job_ids_before
        return session

    with pytest.raises(FileNotFoundError):
        create_session()
    publish_functions(town, str(tmp_path))
    old_session = create_session()
    publish_functions(town.only(spark.range(1, 4).toDF("objectid")), str(tmp_path))
    query = "SELECT adm_address(7), (SELECT count(*) FROM adm_getallchildobjectid(2))"
    assert tuple(old_session.sql(query).first()) == (expected_room_address(1, True), 14)
    assert tuple(create_session().sql(query).first()) == (None, 2)


def test_published_tables_do_not_duplicate_ancestor_labels_across_siblings(
    spark, town, tmp_path
):
    publish_functions(town, str(tmp_path))
    tables = [
        spark.read.parquet(str(path)) for path in tmp_path.glob("edition-*/adm_*")
    ]
    rows = [row for df in tables for row in df.collect()]
    assert {row.objectid for row in rows if "ул. Садовая" in str(row)} == {4, 5, 6}


def test_transitive_closure_is_complete_without_materializing_all_pairs(
    spark, monkeypatch
):
    materialized_row_counts = []
    tables = small_town.tables()

    def materialize_spy(df):
        materialized_row_counts.append(df.count())
        return materialize(df)

    # Add many apartments to one building, and give one a second parent building in the same town.
    for index, (objectid, parent_id) in enumerate(
        [*((n, 5) for n in range(100, 200)), (100, 13)]
    ):
        row = {"objectid": objectid, "isactive": True, "region": small_town.REGION}
        tables["reestr_objects"].append(row | {"levelid": 11})
        tables["adm_hierarchy"].append(
            row | {"id": 100 + index, "parentobjid": parent_id}
        )
    registry = make_registry(spark, tables)
    monkeypatch.setattr(hierarchy, "materialize", materialize_spy)
    descendants_df, ancestors_df = hierarchy.build_transitive_closure(registry)
    assert to_multiset(descendants_df) == to_multiset(
        hierarchy.find_descendants(registry.objects, registry)
    )
    assert to_multiset(ancestors_df) == to_multiset(
        hierarchy.find_ancestors(registry.objects, registry)
    )
    assert max(materialized_row_counts) <= len(tables["adm_hierarchy"])
