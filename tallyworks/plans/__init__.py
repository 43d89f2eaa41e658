"""One package per subject area.

Each contains modules of DataFrame transformations and, where needed:

* ``jobs``: entry points that read from and write to paths given by the caller;
* ``queries``: functions of ``(spark, folder)`` that each run one query over a folder of input tables;
* ``sql``: equivalent DuckDB SQL queries, used as reference implementations in the tests.
"""
