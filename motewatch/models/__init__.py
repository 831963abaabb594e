"""Models trained on sensor readings: calibration, forecasts, classifiers and spatial fields."""
