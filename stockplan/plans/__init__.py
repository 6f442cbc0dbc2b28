"""End-to-end jobs over a folder of tables: each takes ``(spark, folder)`` and returns a
DataFrame, wiring the operators with the standard parameters in ``plans.params``."""
