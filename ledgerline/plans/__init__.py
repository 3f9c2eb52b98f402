"""Modelling and reporting jobs.

Each public job takes ``(spark, source_folder)`` and returns a DataFrame.
Jobs that materialise tables write them under a fresh folder inside the
session's shared folder and return what they read back.
"""
