"""Exceptions raised for missing or invalid job input."""


class HoldfastError(Exception):
    """Base class for all Holdfast exceptions."""


class MissingInputError(HoldfastError):
    """A source table or upstream job output is missing or incomplete."""


class MissingColumnError(HoldfastError):
    """A table is missing a required column."""


class GrainError(HoldfastError):
    """A join added or dropped account rows."""


class NotEnoughDataError(HoldfastError):
    """There are too few distinct rows to fit a model."""
