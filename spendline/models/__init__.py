"""Models of user spending: inter-arrival times, time-of-day segments and next-day forecasts."""
