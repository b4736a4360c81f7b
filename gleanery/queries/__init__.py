"""Every job as a function of a session and a folder of input tables, giving one DataFrame.

Jobs that write do so to a fresh store in the shared folder and return what they read back. Where
SQL can state a result, it stands beside the function in DuckDB's dialect, for tests to compare.
"""
