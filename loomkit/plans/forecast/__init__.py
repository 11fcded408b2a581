"""Grid reserve forecasting jobs: station logs to daily temperatures, reserve
extracts to daily series, forecast documents, diagnostics and the blended
regression and seasonal forecast."""
