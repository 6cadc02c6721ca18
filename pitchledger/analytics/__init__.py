"""Analytics over the daily snapshot history of players, prices, matches, transfers and entries."""
