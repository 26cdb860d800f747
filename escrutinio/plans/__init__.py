"""The jobs. Each takes a session and the folder of landed tables, and returns a DataFrame.

Jobs that write also take an `output` folder, and use a new one in the cluster's shared folder if
none is given. A `.sql` file beside a job states the same result independently, for DuckDB.
"""
