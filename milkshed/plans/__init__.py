"""The dairy logic, as functions from DataFrames to DataFrames. Nothing here knows where data is kept.

Results are lazy, but making a plan may run small jobs: to measure group sizes, or to materialize
something that the plan reads more than once.
"""
