"""DataFrame -> DataFrame operators: silver features, profiles, KPIs, windows, imbalance,
data quality, splits, models and evaluation."""
