"""Reference implementations of the query plans in DuckDB SQL.

The queries favour simplicity over scalability: they use ranking windows and joins where the plans
use aggregations and state. They serve as readable specifications and as an independent check.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_TABLES_PATH = Path(__file__).with_name("common_tables.sql")


def load_plan_sql(plan: Callable) -> str | None:
    """Load the reference SQL for `plan`, or return None if it has none.

    The query is stored as `<plan name>.sql` next to the plan's module. It reads views named
    after the input tables and may use the CTEs in `common_tables.sql`.
    """
    sql_path = Path(inspect.getfile(plan)).with_name(f"{plan.__name__}.sql")
    if not sql_path.exists():
        return None
    return (
        f"{_COMMON_TABLES_PATH.read_text()}\nSELECT * FROM (\n{sql_path.read_text()})"
    )
