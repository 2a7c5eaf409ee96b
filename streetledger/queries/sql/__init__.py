"""Reference DuckDB SQL that defines each query's expected result for the tests.

The statements are written for clarity and are not meant for large data. Each file contains one
SELECT, in which `${other}` refers to the result of `other.sql`, or to the dataset table of that
name. `${state:other}` evaluates it against another state of the registry, whose rows for all
source tables are defined by `<state>_records.sql`.
"""

import re
from importlib import resources

from streetledger.model import STANDARD_LAYOUT, TABLE_GROUPS

PLACEHOLDER = re.compile(r"\$\{(?:(\w+):)?(\w+)\}")


def has_statement(name: str) -> bool:
    """Return whether a query has a reference SQL file."""
    return (resources.files(__name__) / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build a query's SQL as a single statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def resolve(name: str, state: str | None) -> str:
        alias = f"{state or 'present'}__{name}"
        if alias in ctes:
            return alias
        if has_statement(name):
            template = (resources.files(__name__) / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes[alias] = PLACEHOLDER.sub(
                lambda match: resolve(match[2], match[1] or state), template
            )
        elif state and (name in STANDARD_LAYOUT or name in TABLE_GROUPS):
            records_alias = resolve(f"{state}_records", None)
            sources = TABLE_GROUPS.get(name, [name])
            ctes[alias] = (
                f"SELECT * FROM {records_alias} WHERE source_table IN {list(sources)}\n"
            )
        else:
            return name
        return alias

    result_alias = resolve(name, None)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {result_alias}"
