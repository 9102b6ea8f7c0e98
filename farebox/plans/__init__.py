"""Runnable plans: each reads the tables below a folder and returns or writes results.

Functions named after a report take ``(spark, base_dir)`` and return a
DataFrame; functions ending in ``_job`` also write their outputs.
"""
