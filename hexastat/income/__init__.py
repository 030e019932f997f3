"""Household income indicators (Filosofi) for communes and census tracts."""
