"""Reference DuckDB SQL for the queries, run on a snapshot's tables to independently verify the Spark jobs.

The statements are in each package's `sql` directory and use two macros:

- `${name}` expands to the statement in `name.sql`, as a subquery;
- `${exact2: a / b}` expands to exact division rounded to two decimal places, as DuckDB's own division uses doubles.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Return the named SQL statement with its macros expanded."""
    sql = re.sub(
        r"\$\{exact(\d): ([^}]+?)\s+/ ([^}]+)\}",
        _exact_division_sql,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: f"({statement(match[1])})", sql)


def _exact_division_sql(match: re.Match) -> str:
    places = int(match[1])
    dividend = f"(({match[2]})::DECIMAL(30,4) * {10 ** (places + 4)})::HUGEINT"
    divisor = f"(({match[3]})::DECIMAL(30,4) * 10000)::HUGEINT"
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    )
    unscaled_value = (
        f"try_cast(sign({dividend}) * sign({divisor}) * ({magnitude}) AS DECIMAL(22,0))"
    )
    return f"({unscaled_value} * {10**-places:.{places}f})::DECIMAL(22,{places})"
