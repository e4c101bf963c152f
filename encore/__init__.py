"""Warehouse and reporting jobs for a music subscription service, built on Spark DataFrames.

Subpackages:

* ``sources``    reading and writing tables (Parquet, CSV, JDBC) and the warehouse store;
* ``functions``  column expressions shared by the operators (durations, coverage, keys);
* ``operators``  DataFrame-to-DataFrame building blocks: dimensions, facts, reports,
                 batch changes, audits, insert-only loads, play hygiene, sketches;
* ``plans``      end-to-end jobs that read a folder of tables and run the operators;
* ``streaming``  Structured Streaming versions of the play and change-request jobs.
"""
