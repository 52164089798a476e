"""Built-in jobs. Each public function takes `(spark, data_dir)` and keyword options, and returns a DataFrame.

A job module's `_sql` counterpart holds equivalent DuckDB reference queries; the tests compare their results.
"""
