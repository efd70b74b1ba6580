"""Ready-made jobs and reports over a folder of Parquet tables.

Every plan is a function of a session and a data folder that returns a DataFrame. A plan that
writes something takes an `output_dir`; without one it uses a new folder in shared storage.

Beside each module lies a `*_sql` module. It states the same results in plain DuckDB SQL, with no
regard for scale, and the tests hold the plans to it.
"""
