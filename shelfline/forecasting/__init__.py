"""One-week-ahead demand forecasts for every store-product pair, and their evaluation."""
