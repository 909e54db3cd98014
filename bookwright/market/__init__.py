"""Analyses of trades, candles and quotes."""
