"""Built-in analyses of the snapshot tables. Each takes a SparkSession and the table directory and returns a DataFrame.

Analyses that persist intermediate tables or models write them to a new directory under `spark.checkpoint.dir`. The
`sql` directory holds DuckDB reference queries for many of them, which the tests use to verify their results.
"""

from importlib.resources import files


def get_analysis_sql(name: str) -> str:
    """Return the reference SQL for an analysis. The query expects views named after the tables."""
    ctes, query = (
        files(__name__).joinpath("sql", f"{stem}.sql").read_text()
        for stem in ("shared_steps", name)
    )
    return f"{ctes}\nSELECT * FROM (\n{query})"
