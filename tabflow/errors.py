"""Errors that stop a job before it publishes anything."""


class TabflowError(Exception):
    """Base class for errors raised explicitly by this library."""


class ConfigurationError(TabflowError):
    """The Spark session is missing a required setting."""


class InputError(TabflowError):
    """An input cannot be read, or lacks the required columns, types or shape."""


class FeedValidationError(InputError):
    """Strict mode found malformed dates or counts in a feed."""


class NotPublishedError(TabflowError):
    """A directory has no complete release, or the release is missing a requested part."""


class TrainingError(TabflowError):
    """A model cannot be fitted to the given rows."""
