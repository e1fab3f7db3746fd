"""Operators that turn web pages and documents into training data for language models."""

from rallyhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)
