"""Risk alerts and replenishment recommendations based on stock levels and forecasts."""
