"""Reports and models. Each takes DataFrames and returns a DataFrame.

``views`` and ``purchases`` are cleaned events from ``operators.cleaning.clean``, and
``sessions`` holds their per-session aggregates from ``operators.sessions.aggregate_sessions``.
"""
