"""Row validation checks, defined once as ``{reason: condition}`` and used to filter rows and report failures."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def first_failure_reason(checks: Mapping[str, Column]) -> Column:
    """Return the reason for the first failed check, or null if the row passes all checks."""
    return F.coalesce(
        *(
            F.when(condition, None).otherwise(reason)
            for reason, condition in checks.items()
        )
    )
