"""Jobs and queries: each public function takes ``(spark, root)``, where ``root`` is the
folder holding the stored tables, reads what it needs and returns a DataFrame.

Modules also hold, next to each query, reference SQL that states the same result over
the stored tables (as DuckDB views named like the tables); tests compare the two.
"""
