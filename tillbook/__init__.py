"""Retail sales analytics on Spark: from raw invoice lines to revenue, segments and forecasts."""
