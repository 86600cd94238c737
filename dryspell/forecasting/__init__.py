"""Neural network for risk class forecasting: training, model registry, scoring and evaluation."""
