"""Column-level transforms shared by batch and streaming jobs.

Every function takes a DataFrame and returns a DataFrame built only from
built-in Spark expressions, so it composes with ``DataFrame.transform`` and
stays inside whole-stage code generation.
"""
