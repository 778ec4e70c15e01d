"""Keyed flight logs on Spark: validate update orders, apply them and keep read models up to date."""
