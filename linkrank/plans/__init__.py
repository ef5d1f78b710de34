"""Whole jobs over a dump folder.

Each function takes a session and the folder holding the Parquet tables, runs
one job from the tables to its result, and returns the result as a DataFrame.
Jobs that leave files behind (text files, table versions, restart state)
take an output folder, defaulting to a new folder under the session's
checkpoint folder.
"""
