"""Column-expression helpers: canonical keys, dates, measures, URNs and video links.

All helpers return native Spark column expressions, so they stay inside
whole-stage code generation and never ship rows to Python.
"""
