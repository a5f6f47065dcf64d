"""Tests for the tickertide library."""
