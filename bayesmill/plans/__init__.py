"""Composed plans: the cross-validated experiment and its variants."""
