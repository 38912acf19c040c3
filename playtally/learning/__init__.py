"""Rating, clustering, forecasting and recommendation models built on the counters."""
