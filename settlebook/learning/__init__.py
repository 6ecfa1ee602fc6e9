"""Risk, attribution, segmentation and forecasting models trained on the full ledger."""
