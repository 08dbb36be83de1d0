"""Spark ML models that complement association rules or serve as alternatives to them."""
