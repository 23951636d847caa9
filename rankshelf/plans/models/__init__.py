"""Models trained on position history: rank forecasts, exit risk, product segments and phrase recommendations."""
