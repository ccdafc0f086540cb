"""Batch jobs. Each takes a SparkSession and a dataset directory, and returns its result.

Jobs that write output use `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. `model` and `encoder` default to the dataset's recorded calls and token
vectors. `topics` points to live topics (`kafka://host:port` or a directory) and `store` to a live
validated table (a JDBC URL or a job's `out_dir`), overriding those in the dataset.
"""
