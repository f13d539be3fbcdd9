"""Predefined jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Where a result can be
expressed in SQL, ``sql/`` contains a DuckDB reference query that the tests compare the job against.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses: "


def load_result_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, including the files listed in its ``-- uses:`` directive as CTEs."""
    sql = files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    dependencies = [
        cte_name
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for cte_name in line[len(_USES_DIRECTIVE) :].split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{load_result_sql(cte_name)})" for cte_name in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
