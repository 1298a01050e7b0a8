"""Models built on the collected data: engagement forecasts, rate-limit risk, topics and communities."""
