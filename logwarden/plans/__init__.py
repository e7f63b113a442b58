"""Runnable jobs: each binds the stored tables under a folder to operators.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; parameters with
defaults are keyword-only.
"""
