"""Readers and writers for input tables, JSON feeds, stored tables and relational databases."""
