"""Machine learning models trained on the shop's historical data.

A model with a ``cutoff`` is trained only on data before that date. Actual outcomes after the cutoff
are returned alongside each prediction, so the output also serves as a backtest.
"""
