"""A Spark data lake for identifying churned and reactivated bank customers."""

__version__ = "0.1.0"
