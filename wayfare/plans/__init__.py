"""Query plans: views, analytics, table builders and runnable jobs."""
