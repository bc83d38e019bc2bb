"""Generic operators over event DataFrames.

Keys, time column, predicates and durations are arguments, so each operator
serves any event table; the monitoring jobs in ``shopvigil.plans`` are presets.
"""
