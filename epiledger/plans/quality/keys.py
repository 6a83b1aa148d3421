"""Primary key validation for the incoming datasets."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from epiledger.operators.cleaning import trim_columns
from epiledger.operators.constraints import ConstraintError, find_key_violations
from epiledger.operators.stacking import stack
from epiledger.schemas import COUNTRIES, VACCINATIONS, WEEKLY
from epiledger.scratch import checkpoint_dataframe

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyReport:
    """Validation results: all incomplete or duplicate keys, and whether each table ``passed``."""

    violations: DataFrame
    passed: dict[str, bool]

    def require(self, *tables: str) -> None:
        """Guard a write: raise ``ConstraintError`` if any of ``tables`` (default: all) failed."""
        failed = [name for name in tables or self.passed if not self.passed[name]]
        if failed:
            raise ConstraintError(f"Broken primary key in {', '.join(failed)}")


def check_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> KeyReport:
    """Validate each table's primary key. Violations list key values as ``key_1``, ``key_2``..."""
    key_positions = range(
        1, max(len(key_columns) for _, key_columns in tables.values()) + 1
    )

    def select_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        key_exprs = [
            (col(column) if column else lit(None))
            .cast("string")
            .alias(f"key_{position}")
            for position, column in zip_longest(key_positions, key_columns)
        ]
        return find_key_violations(df, key_columns).select(
            "rule", *key_exprs, "row_count"
        )

    violations = checkpoint_dataframe(
        stack(
            "table_name",
            {name: select_violations(*table) for name, table in tables.items()},
        )
    )
    violation_counts = dict(violations.groupBy("table_name").count().collect())
    for name in tables:
        _log.info(
            "%s: %s",
            name,
            (
                f"{violation_counts[name]} bad keys"
                if name in violation_counts
                else "passed"
            ),
        )
    return KeyReport(
        violations, {name: name not in violation_counts for name in tables}
    )


def check_incoming(
    feed: DataFrame, sheet: DataFrame, vaccinations: DataFrame
) -> KeyReport:
    """Validate the keys of the three incoming datasets, trimming names as a load would."""
    return check_keys(
        {
            "weekly_feed": (
                trim_columns(feed, WEEKLY.trimmed),
                (*WEEKLY.key, "snapshot_date"),
            ),
            "country_sheet": (trim_columns(sheet, COUNTRIES.trimmed), COUNTRIES.key),
            "vaccinations": (vaccinations, VACCINATIONS.key),
        }
    )
