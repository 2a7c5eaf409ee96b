"""A test registry of sixteen objects, each exercising one rule. All names are fictional."""

from datetime import date

REGION = 61
OPEN_END_DATE = date(2079, 6, 6)

# objectid, level, parent ID, detail table, detail fields, and the table marking the object inactive.
OBJECTS = [
    (1, 1, 0, "addr_obj", {"name": "Тестовая", "typename": "обл"}, None),
    (2, 2, 1, "addr_obj", {"name": "Северный", "typename": "р-н"}, None),
    (3, 5, 2, "addr_obj", {"name": "Приморск", "typename": "г"}, None),
    (4, 8, 3, "addr_obj", {"name": "Садовая", "typename": "ул"}, None),
    (5, 10, 4, "houses", {"housetype": 2, "housenum": "12"}, None),
    (6, 11, 5, "apartments", {"aparttype": 2, "number": "45"}, None),
    (7, 12, 6, "rooms", {"roomtype": 1, "number": "2"}, None),
    (8, 17, 5, "carplaces", {"number": "007"}, None),
    (9, 9, 4, "steads", {"number": "14"}, None),
    (10, 8, 3, "addr_obj", {"name": "Старая", "typename": "ул"}, "registry"),
    (11, 10, 10, "houses", {"housetype": 2, "housenum": "1"}, None),
    (12, 8, 3, "addr_obj", {"name": "Пустая", "typename": "ул"}, "detail"),
    (13, 10, 12, "houses", {"housetype": 2, "housenum": "5"}, None),
    (14, 15, 3, None, {}, None),
    (15, 10, 4, "houses", {"housetype": 2, "housenum": "9"}, "hierarchy"),
    (16, 8, 3, "addr_obj", {"name": "Новый", "typename": "пер"}, None),
]
ADDITIONAL_NUMBERS = {
    5: {"addtype1": 10, "addnum1": "3", "addtype2": 7, "addnum2": "1"}
}

TYPE_DICTIONARY_ROWS = [
    ("addr_obj_types", 1, 1, "обл", "Область"),
    ("addr_obj_types", 2, 2, "р-н", "Район"),
    ("addr_obj_types", 3, 5, "г", "Город"),
    ("addr_obj_types", 4, 8, "ул", "Улица"),
    ("house_types", 2, None, "д.", "Дом"),
    ("house_types", 7, None, "стр", "Строение"),
    ("house_types", 10, None, "к.", "Корпус"),
    ("apartment_types", 2, None, "кв", "Квартира"),
    ("room_types", 1, None, "ком.", "Комната"),
]

PARAMS = [
    (1, 5, 19, "1", OPEN_END_DATE),
    (2, 5, 5, "347900", date(2020, 1, 1)),
    (3, 5, 5, "347901", OPEN_END_DATE),
    (4, 5, 8, "61:58:1:12", date(2025, 1, 1)),
    (5, 5, 19, "1", date(2020, 1, 1)),
]


def _build_rows(columns: str, values: list[tuple], **common_fields) -> list[dict]:
    return [dict(zip(columns.split(), row), **common_fields) for row in values]


def tables() -> dict[str, list[dict]]:
    result = {
        name: []
        for name in ("reestr_objects", "adm_hierarchy", "addr_obj", "houses", "units")
    }
    paths = {0: []}
    for objectid, level, parent_id, source_table, detail, inactive_in in OBJECTS:
        paths[objectid] = [*paths[parent_id], str(objectid)]
        common_fields = {"id": objectid, "objectid": objectid, "region": REGION}
        registry_entry = {"levelid": level, "isactive": inactive_in != "registry"}
        edge = {"parentobjid": parent_id, "isactive": inactive_in != "hierarchy"}
        result["reestr_objects"].append(common_fields | registry_entry)
        result["adm_hierarchy"].append(
            common_fields | edge | {"path": ".".join(paths[objectid])}
        )
        if source_table:
            record = {
                "source_table": source_table,
                "level": level,
                "isactive": inactive_in != "detail",
            }
            record |= detail | ADDITIONAL_NUMBERS.get(objectid, {})
            result.get(source_table, result["units"]).append(common_fields | record)
    return result | {
        "type_words": _build_rows(
            "source_table id level shortname name", TYPE_DICTIONARY_ROWS
        ),
        "houses_params": _build_rows(
            "id objectid typeid value enddate", PARAMS, region=REGION
        ),
        "scope_catalog": _build_rows(
            "objectid name is_active", [(3, "city", True), (2, "district", False)]
        ),
    }
