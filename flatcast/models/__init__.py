"""Models for predicting individual flat prices and forecasting monthly mean prices."""
