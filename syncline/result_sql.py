"""Reference implementations of the jobs in plain DuckDB SQL, used as test oracles and documentation.

Each job's query is in the file of the same name in its package's ``sql`` folder. Queries assume the
default settings, read the input tables as views and may use the tables defined in ``parsed_tables.sql``.
"""

from collections.abc import Sequence
from importlib.resources import files


def result_sql(
    packages: Sequence[str] = ("syncline.plans", "syncline.streaming")
) -> dict[str, str]:
    """Return the self-contained reference queries, keyed by job name."""
    parsed_tables = (
        files("syncline.sources")
        .joinpath("parsed_tables.sql")
        .read_text(encoding="utf-8")
    )
    return {
        path.name.removesuffix(
            ".sql"
        ): f"{parsed_tables}SELECT * FROM (\n{path.read_text(encoding='utf-8')})"
        for package in packages
        for path in files(package).joinpath("sql").iterdir()
    }
