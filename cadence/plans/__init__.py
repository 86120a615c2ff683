"""End-to-end plans: collectors, exports, view registration, report refresh,
and one job per named query taking ``(spark, tables_root)``."""
