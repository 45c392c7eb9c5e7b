"""Tables that enforce database-style not-null and length constraints on every write.

Violations are counted with `DataFrame.observe` in the write tasks themselves, so a valid load needs
no second pass and the validated rows are exactly the rows written. A load that violates a
constraint is never committed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotemill.sinks.table import Table


@dataclass(frozen=True)
class TableConstraints:
    """Non-nullable columns and maximum string column lengths, in code points."""

    not_null: Sequence[str]
    max_length: Mapping[str, int]

    def nulls(self) -> dict[str, Column]:
        return {f"{name}_null": F.isnull(name) for name in self.not_null}

    def excesses(self) -> dict[str, Column]:
        return {
            f"{name}_too_long": F.length(name) > limit
            for name, limit in self.max_length.items()
        }

    def broken(self) -> Column:
        """Return the comma-separated names of a row's violated constraints, or null if none."""
        names = [
            F.when(is_violated, name)
            for name, is_violated in (self.nulls() | self.excesses()).items()
        ]
        return F.nullif(F.concat_ws(",", *names), F.lit(""))


class ValidationCounts(NamedTuple):
    """Input row count of a write, and the number of rows violating each constraint type."""

    n_offered: int
    n_null: int
    n_too_long: int


class ConstraintViolationError(ValueError):
    """Raised when a write violates the table's constraints. No rows are committed."""


class ValidatedTable(Table):
    """A table that raises `ConstraintViolationError` on invalid writes.

    `tally` holds the validation counts of the latest write.
    """

    def __init__(self, table: Table, constraints: TableConstraints):
        super().__init__(table.spark, table.folder.path, table.spec)
        self.rules = constraints
        self.tally = ValidationCounts(0, 0, 0)

    def _write_partitions(
        self, df: DataFrame, path: str, partition_cols: list[str]
    ) -> None:
        """Write and validate the rows.

        Counts are taken after the last shuffle, so sampling and retries cannot double-count rows.
        """
        check_groups = self.rules.nulls(), self.rules.excesses()
        count_exprs = [
            F.count("*"),
            *(
                F.count_if(reduce(or_, checks.values(), F.lit(False)))
                for checks in check_groups
            ),
        ]
        observation = Observation()
        observed_df = df.observe(
            observation,
            *[
                expr.alias(name)
                for expr, name in zip(count_exprs, ValidationCounts._fields)
            ],
        )
        super()._write_partitions(observed_df, path, partition_cols)
        self.tally = ValidationCounts(**observation.get)
        if self.tally.n_null or self.tally.n_too_long:
            raise ConstraintViolationError(
                f"{self.folder.path} refused a load: {self.tally}"
            )
