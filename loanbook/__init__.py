"""Instalment-finance account reporting on Spark.

Turns month-end snapshots of instalment-loan accounts into staging,
exception and reporting tables (two standardisation versions, v1 and v2),
plus audit, data-quality, portfolio, history and streaming jobs over them.
"""
