"""Pipeline exceptions. A job that raises one of these has not published any data."""


class Refusal(RuntimeError):
    """Base class for errors that deliberately abort a job."""


class InvalidDeliveryError(Refusal):
    """Delivered files are missing, malformed or inconsistent with what the source declared."""


class MissingTablesError(Refusal):
    """A required table, table version or environment does not exist."""


class InconsistentRunsError(Refusal):
    """The input tables were not all produced by the same run."""


class NullConstraintError(Refusal):
    """A non-nullable column contains nulls."""


class RowCountMismatchError(Refusal):
    """The retained, dropped and rejected row counts do not sum to the input row count."""


class ConcurrentCommitError(Refusal):
    """Another run committed to the layer first."""
