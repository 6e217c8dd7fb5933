"""DataFrame-in, DataFrame-out building blocks: cleaning, keys, star model, checks, reports, measures, forecasts, store model."""
