"""Named queries that run operators or jobs on the input tables in a data directory.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output or read the register
also accept `warehouse_dir`. If it is omitted, they read the register from `data_dir` and write to a new
directory under `spark.checkpoint.dir`. Reuse the same `warehouse_dir` to resume from earlier runs and to
report on the register with their changes applied.
"""
