"""Reports on attention, leaderboards, coins and the relationship between mentions and prices."""
