"""DataFrame-to-DataFrame operators: cleaning, FX, bars, dividends, the price
star, ads, campaign history and events."""
