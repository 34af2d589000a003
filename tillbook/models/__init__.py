"""Forecasting, prediction and recommendation models trained on typed order lines.

Each model trains only on data before its cutoff date. Where later data is available, the actual
outcome is returned alongside the prediction, so every run is also a backtest.
"""
