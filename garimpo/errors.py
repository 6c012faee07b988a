"""Exceptions with actionable messages for the operator."""


class GarimpoError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(GarimpoError):
    """A job's required input has not been produced yet."""


class SnapshotNotReadyError(GarimpoError):
    """The landed files do not form a usable monthly snapshot."""


class MalformedRecordsError(GarimpoError):
    """An archive parsed in strict mode contains a record with the wrong number of fields."""

    def __init__(self, archive: str):
        super().__init__(
            f"{archive} has a record with the wrong number of fields. Fetch it again and rerun."
        )


class ConvergenceError(GarimpoError):
    """An iterative job reached its iteration limit without converging."""


class NotReadOnlyError(GarimpoError):
    """The submitted SQL is not a single read-only query."""


class OutputExistsError(GarimpoError):
    """A job's output location already exists."""


class UnreadableArchiveError(GarimpoError):
    """A landed archive has the expected size but cannot be extracted."""


class UnknownRequestError(GarimpoError):
    """The requested lookup, view or page does not exist."""
