"""Batch jobs: each reads the input tables of a folder and returns a DataFrame.

`rareflow.plans.jobs` chains the layers (bronze, silver, gold, exports, models);
`rareflow.plans.queries` exposes every report as a function of (spark, source folder).
"""
