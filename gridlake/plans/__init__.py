"""Jobs and reports, composed from the operators and sources.

Each module exposes two interfaces: functions over DataFrames or a lake, and named queries that
take `(spark, data_dir)` and read the input tables from that directory.
"""
