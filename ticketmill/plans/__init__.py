"""Jobs that read input, apply operators and return a result. Each module lists its jobs in `JOBS`.

Most jobs take `(spark, data_dir)`. Jobs that write output also accept an `output_dir`, which defaults to
a new folder in the cluster's shared directory. The `*_sql` modules provide reference implementations in
plain DuckDB SQL, which the tests compare the job results against.
"""
