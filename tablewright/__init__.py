"""Spark jobs that turn stored web captures, workbooks, ledgers and form data into tables.

The package is organised by role:

* ``sources``   - declared schemas, validated readers and table sinks;
* ``functions`` - Column-to-Column helpers and the per-page HTML helper;
* ``operators`` - DataFrame-to-DataFrame building blocks;
* ``plans``     - whole jobs of the form ``job(spark, tables_dir)``;
* ``streaming`` - incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Python workers may not have this package on their path (for example when a
    job is submitted from a notebook).  Pickling its functions and classes by value
    sends the code with each task instead."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
