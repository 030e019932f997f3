"""Workforce statistics by département: health professionals and hiring needs."""
