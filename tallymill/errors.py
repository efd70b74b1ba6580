"""Exceptions that fail a job before it publishes incorrect data."""


class InputError(ValueError):
    """The input is invalid and cannot be processed."""


class SettingsError(InputError):
    """A setting is unknown or has an invalid value."""


class MissingInputError(InputError):
    """A required input file does not exist."""


class MalformedFileError(InputError):
    """An order file is not a single valid JSON array of order records."""


class MissingFieldError(InputError):
    """A required field is missing from the schema or is null in every row."""


class InvalidTimestampError(InputError):
    """An order that should be reported has an unparseable creation timestamp."""


class CheckpointMismatchError(InputError):
    """A stream's outputs are ahead of its checkpoint or were written with a different one."""


class PublishError(RuntimeError):
    """A published table does not match the rows that were written to it."""
