"""Version comparison for the maintenance tool, and the releases that changed its log output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, to_column

# Minimum versions that log every parameter, qualify statistics reliably, and log idle time and passes.
FULL_PARAMETER_LOGGING_VERSION = "2.15"
RELIABLE_QUALIFICATION_VERSION = "3.7.0"
IDLE_TIME_AND_PASS_LOGGING_VERSION = "3.8.5"

_DOTTED_INTEGERS = r"\A[0-9]{1,38}(?:\.[0-9]{1,38})*+\z"
_TRAILING_ZEROS = r"(?:\.0++)++\z"


def version_key(version: ColumnOrName) -> Column:
    """Build a numeric sort key for a dotted version: 3.10 sorts after 3.8.5 and equals 3.10.0.

    Null and malformed values share a key that sorts before all valid versions.
    """
    version = to_column(version)
    parts = F.split(F.regexp_replace(version, _TRAILING_ZEROS, ""), r"\.")
    return (
        F.when(version.rlike(_DOTTED_INTEGERS), parts)
        .otherwise(F.array())
        .cast("array<decimal(38,0)>")
    )


def version_at_least(version: ColumnOrName, min_version: str) -> Column:
    """Check whether the version is ``min_version`` or later. Never returns null."""
    return version_key(version) >= version_key(F.lit(min_version))
