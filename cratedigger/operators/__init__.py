"""Catalog, playlist, radar and run operators, each a DataFrame plan.

Every public query function takes ``(spark, root)`` - the session and the folder
holding the landed tables - plus optional parameters, and returns a lazy
DataFrame.  Helpers that compose into larger jobs take DataFrames.
"""
