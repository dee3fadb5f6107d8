"""Cleaning, moderating, deduplicating and summarising feeds of user-written reviews on Spark."""
