"""Data quality audits for the mentions table, the price feeds and the ticker dictionary."""
