"""End-to-end jobs over the named input tables.

Each job is a function ``(spark, base_dir) -> DataFrame``: it reads the tables it
needs from ``base_dir``, writes the side outputs its purpose calls for (models,
quarantines, reports) into the session's work folder, and returns its result table.
"""
