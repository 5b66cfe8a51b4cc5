"""Predefined queries that run each job on a data folder: `query(spark, data_dir) -> DataFrame`.

The folder contains the source extract for 1999-12-01, the warehouse state before that load, and
the following month's feeds, with each table stored as `<name>.parquet`. It is read-only: queries
that write use a temporary warehouse on scratch storage. To run the same jobs on a persistent
warehouse or for another date, use `starkeep.plans` and `starkeep.streaming`.

Each module's companion `<module>_sql` defines the expected results in the simplest possible
DuckDB SQL, under the query's name in uppercase. The tests compare the two.
"""
