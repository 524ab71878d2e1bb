"""Preparing text for language-model training: one module per operator.

The operators take DataFrames and work on whole tables; `jobs` applies
them to a folder of tables. Nothing outside this package imports it.
"""
