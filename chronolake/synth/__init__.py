"""Repeatable fake purchase and item logs for tests and load trials."""
