"""Retail customer lifecycle analytics on Spark.

Raw invoice lines in; clean lines, RFM segments, cohort retention, customer
lifetime value, segment summaries, data-quality reports, workbook loading and
streaming variants out. Every job is a DataFrame plan; see ``plans.jobs`` for
one runnable job per report and ``plans.pipeline`` for the staged pipeline.
"""
