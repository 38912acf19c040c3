"""Ready-to-run queries and jobs over a folder of input tables.

Each plan takes `(spark, data_dir)` and returns a DataFrame; `sources.tables` lists the tables.
Plans that write also accept an `output` path, defaulting to a new folder under
`spark.checkpoint.dir`, and return the data read back from it. The input folder is never modified.

Each module has a matching `<module>_sql` with equivalent DuckDB queries used by the tests.
"""

MODULES = (
    "ingest",
    "merges",
    "syncs",
    "upkeep",
    "reports",
    "insights",
    "streams",
    "estimates",
)
