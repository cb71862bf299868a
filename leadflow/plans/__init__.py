"""Jobs over a folder of raw tables: each takes (spark, folder) and returns a DataFrame.

A job reads the raw tables it needs with their fixed schemas, composes the
operators and returns the result lazily (jobs that store tables or run
streams write first and return what they stored). Where a job's result can be
stated in plain SQL, the SQL sits beside it as a constant, written for DuckDB
over views named like the raw tables; the tests compare the two.
"""
