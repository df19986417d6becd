"""Exceptions raised by kinfold jobs."""


class KinfoldError(Exception):
    """Base class for errors caused by a job's input or configuration."""


class RoundLimitError(KinfoldError):
    """Raised when vertices remain unclustered after the maximum number of pivot rounds."""


class BadLineError(KinfoldError):
    """Raised when a line cannot be parsed as an integer pair and the caller chose to fail on malformed lines."""


class InvalidClusteringError(KinfoldError):
    """Raised when a clustering has missing, unknown or duplicate vertices."""


class StateMismatchError(KinfoldError):
    """Raised when a checkpoint was written for a different graph or vertex order."""


class NoTrainingDataError(KinfoldError):
    """Raised when there are no training examples to fit a model on."""
