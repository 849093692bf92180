"""Operators: functions from DataFrames to DataFrames.

Inputs are the loaded tables of ``riskframe.sources`` (parsed times, NaN
amounts as null) unless a docstring says otherwise.
"""
