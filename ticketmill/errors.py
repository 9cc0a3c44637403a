"""Exceptions for job failures that the user can fix."""


class TicketmillError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class ConfigurationError(TicketmillError):
    """A required setting is missing or invalid."""


class InputError(TicketmillError):
    """An input is missing, unreadable, empty or invalid for the job."""


class SchemaError(TicketmillError):
    """An input is missing a required column."""


class LoadError(TicketmillError):
    """A load would violate, or has violated, a constraint on its target table."""


class MissingArtifactsError(TicketmillError):
    """One or more saved model artifacts are missing."""

    def __init__(self, path: str, names: list[str]):
        super().__init__(f"Artifacts missing from {path}: {', '.join(names)}")
        self.names = names
