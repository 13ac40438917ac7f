"""The batch jobs, grouped by subject.

A module has two kinds of function. *Plans* take DataFrames and return a DataFrame for a whole
range of days. *Jobs*, named ``run_...``, take a session and a source, feed a plan, and store its
result where the job calls for that. A ``.sql`` file beside them states the same result in plain
DuckDB SQL for the default period, and the tests hold the two against each other.
"""
