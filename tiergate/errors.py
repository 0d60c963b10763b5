"""Exceptions that abort a job."""


class JobError(RuntimeError):
    """Base class for errors that the CLI reports with a message and exit code 1."""


class InvalidRequest(JobError, ValueError):
    """The requested suite, stage, version or setting is invalid."""


class TableNotFound(JobError, FileNotFoundError):
    """A table was read before it was first written."""


class DeliveryRejected(JobError):
    """The delivery is incomplete and must not be loaded."""


class ChecksFailed(JobError):
    """At least one check failed or could not run."""


class SchemaMismatch(JobError):
    """A DataFrame's schema does not match the target table's schema."""


class WriteConflict(JobError):
    """Another job modified the table concurrently, so this job must be restarted."""


class ContentChanged(JobError):
    """A rewrite failed to preserve the table's rows and was not committed."""


class RunStopped(JobError):
    """A run was stopped on request; restart it with the same run id to resume."""
