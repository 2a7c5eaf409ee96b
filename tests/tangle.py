"""A randomly generated test registry combining every kind of data quality issue.

The hierarchy contains a wide tree, a very deep branch, a long cycle with a tail, short cycles,
objects with multiple parents, and a skewed parent whose children make up a third of all objects.
Any optional column may be null. All data is synthetic.
"""

import random
from datetime import date, datetime, timedelta

from streetledger.functions.levels import DETAIL_TABLES
from tests import small_town

N_OBJECTS = 420
DEEP_BRANCH = range(20, 90)
LONG_CYCLE = range(90, 130)
TAIL = range(130, 155)
SKEWED_PARENT = 3

NAMES = [
    *(
        "Велтармск",
        "велтармск",
        "Велтарск",
        "Садовая",
        "Садовой",
        " Садовая",
        "Садовая ",
    ),
    *("Ёлкино", "Елкино", "Новый Новый", "1-я Луговая", "NULL", "", " ", "Майская"),
    *("ааааа", "аааааа", "𝔸𝔹ℂ𝔻𝔼", "𝔸𝔹ℂ𝔻𝔽", 'СНТ "Луч" & сад', "a\\b", "№ 5½"),
]
HOUSE_NUMBERS = ["1", "1", "2", "12а", "12А", "007", "7/2", "", "-", "б/н"]
PARAM_VALUES = ["347900", "347901", "347900\n", "34790", "61:1", "61:1 ", " ", "", "1"]
DATES = [
    date(2019, 1, 1),
    date(2020, 1, 1),
    date(2025, 4, 1),
    date(2025, 4, 2),
    date(2099, 12, 31),
]
LEVELS = [1, 2, 3, 4, 5, 5, 6, 7, 8, 8, 8, 9, 10, 10, 10, 10, 10, 11, 11, 12, 17, 15]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    objectids = rng.sample(range(1, 1000), N_OBJECTS)
    objectids = [
        objectid << 33 if objectid % 3 == 0 else objectid for objectid in objectids
    ]
    record_ids = iter(rng.sample(range(1, 4000), 3999))
    result = {"type_words": small_town.tables()["type_words"]}

    def choose_or_null(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def add_with_duplicates(table_name, **row):
        result.setdefault(table_name, []).extend([row] * rng.choice([1, 1, 1, 1, 2, 3]))

    def add_record(table_name, index, **row):
        validity_period = {
            "startdate": choose_or_null(DATES[:3]),
            "enddate": choose_or_null(DATES + DATES[-1:] * 4),
        }
        flags = {
            "isactive": choose_or_null([True, True, True, False]),
            "isactual": choose_or_null([True, False]),
        }
        keys = {
            "id": next(record_ids),
            "objectid": objectids[index],
            "region": 1 + index % 3,
        }
        add_with_duplicates(table_name, **keys | validity_period | flags | row)

    for index, objectid in enumerate(objectids):
        has_fixed_parent = index < TAIL.stop + 3
        level = 1 if index == 0 else choose_or_null(LEVELS)
        if has_fixed_parent or rng.random() < 0.95:
            is_active = has_fixed_parent or choose_or_null([True] * 8 + [False])
            guid = choose_or_null([f"guid-{index}", f"guid-{index // 9}"])
            registry_entry = {
                "objectguid": guid,
                "levelid": level,
                "isactive": is_active,
            }
            add_with_duplicates(
                "reestr_objects",
                objectid=objectid,
                region=1 + index % 3,
                **registry_entry,
            )

        if has_fixed_parent:
            parent_id = objectids[_get_fixed_parent_index(index)] if index else 0
            edges = [{"parentobjid": parent_id, "isactive": True}]
        else:
            parent_ids = [
                objectids[SKEWED_PARENT],
                objectids[SKEWED_PARENT],
                *rng.sample(objectids, 2),
            ]
            parent_ids += [rng.choice([0, -1, 5000, objectids[index - 1]])]
            edges = [
                {"parentobjid": choose_or_null(parent_ids)}
                for _ in range(rng.choice([0, 1, 1, 2, 2, 3]))
            ]
        for edge in edges:
            path = f"{edge['parentobjid']}.{objectid}"
            paths = [path, f"{objectids[0]}.{path}", f"{path}.", str(objectid), ""]
            add_record("adm_hierarchy", index, path=choose_or_null(paths), **edge)

        tables_for_level = [
            source_table
            for source_table, levels in DETAIL_TABLES.items()
            if level in levels
        ]
        for source_table in tables_for_level * rng.choice([1, 1, 2, 3]) + rng.sample(
            [*DETAIL_TABLES], index % 7 == 0
        ):
            type_columns = (
                "housetype",
                "addtype1",
                "addtype2",
                "aparttype",
                "roomtype",
            )
            detail = {
                column: choose_or_null([1, 2, 2, 7, 99, None])
                for column in type_columns
            }
            detail |= {
                column: choose_or_null(HOUSE_NUMBERS)
                for column in ("housenum", "number")
            }
            detail |= {
                column: choose_or_null(HOUSE_NUMBERS + [None] * 30)
                for column in ("addnum1", "addnum2")
            }
            detail |= {
                "typename": choose_or_null(["обл", "г", "ул", "Ул", ""]),
                "level": choose_or_null([level, 8]),
            }
            table_name = (
                source_table if source_table in ("addr_obj", "houses") else "units"
            )
            add_record(table_name, index, source_table=source_table, **detail)
            result[table_name][-1]["name"] = choose_or_null(NAMES)
        for _ in range(6 * (level == 10)):
            add_record(
                "houses_params",
                index,
                typeid=choose_or_null([5, 8, 19]),
                value=choose_or_null(PARAM_VALUES),
            )

    addr_obj_ids = [row["id"] for row in result["addr_obj"]]
    for row, next_id in zip(result["addr_obj"], addr_obj_ids[1:]):
        row["previd"] = choose_or_null([0, 9999, rng.choice(addr_obj_ids)])
        row["nextid"] = choose_or_null(
            [0, 9999, row["id"], next_id, next_id, rng.choice(addr_obj_ids)]
        )

    scope_flags = {
        index: rng.random() < 0.7
        for index in rng.sample(range(TAIL.stop, N_OBJECTS), 25)
    }
    scope_flags |= {
        DEEP_BRANCH[10]: False,
        DEEP_BRANCH[50]: True,
        TAIL[20]: True,
        LONG_CYCLE[5]: seed % 2 == 0,
    }
    result["scope_catalog"] = [
        {"objectid": objectids[index], "name": "note", "is_active": is_enabled}
        for index, is_enabled in scope_flags.items()
    ]

    search_terms = [
        *NAMES,
        *HOUSE_NUMBERS,
        "сад",
        "ул.",
        "Садвая",
        "Велтормск",
        "unknown",
    ]
    for lookup_id in range(300):
        requested_id = choose_or_null(objectids)
        args_by_kind = {
            "address": {
                "objectid": requested_id,
                "address_format": choose_or_null(range(11)),
                "abbr": choose_or_null([True, False, None]),
            },
            "ancestry": {
                "objectid": requested_id,
                "ancestor_id": choose_or_null([*objectids[:4], requested_id]),
            },
            "search": {
                "picked_objectid": requested_id,
                "query_text": choose_or_null(
                    [" ".join(rng.choices(search_terms, k=rng.randint(1, 3)))]
                ),
            },
        }
        kind = rng.choice([*args_by_kind])
        asked_at = datetime(2025, 3, 20) + timedelta(hours=lookup_id)
        add_with_duplicates(
            "lookups",
            lookup_id=lookup_id,
            asked_at=asked_at,
            kind=kind,
            **args_by_kind[kind],
        )
    return result


def _get_fixed_parent_index(index: int) -> int:
    """Return the parent index in the fixed subgraphs; a self-loop and a 2-cycle follow `TAIL`."""
    parent_overrides = {
        LONG_CYCLE.start: LONG_CYCLE[-1],
        TAIL.stop: TAIL.stop,
        TAIL.stop + 1: TAIL.stop + 2,
    }
    return parent_overrides.get(
        index, index // 4 if index < DEEP_BRANCH.start else index - 1
    )
