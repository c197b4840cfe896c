"""Runnable jobs: each takes a session and a table folder and returns its result.

A *table folder* holds the landed tables as ``<table>.parquet``; jobs that
produce tables write them under the session's shared folder (see
:mod:`postwave.sources.workspace`) and return what they wrote.
"""
