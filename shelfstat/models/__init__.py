"""Model fitting and forecasting over weekly sales, distributed with Spark."""
