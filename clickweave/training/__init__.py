"""Distributed training loops: alternating least squares, gradient descent and boosting."""
