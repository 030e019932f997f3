"""Analyses that combine sales, census and income data."""
