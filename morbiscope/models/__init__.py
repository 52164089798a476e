"""Models trained on patients' categories.

The features are age in whole years and category flags, so many rows are identical. Each fit first aggregates identical
rows into weighted patterns and iterates over those. The number of patterns plateaus as the population grows.
"""
