"""Declarative cleaning: an entity's rules become one projection and one filter, with no shuffle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import column, source_columns

CAUSES_COLUMN = "_failed_columns"


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns referenced by its cleaning rules."""


def drop_metadata(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the lineage columns and the raw document, except those named in `keep`."""
    retained_cols = {*source_columns(df.columns), *keep}
    return df.drop(*(name for name in df.columns if name not in retained_cols))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with each column's default value."""
    return df.fillna(dict(defaults)) if defaults else df


def all_not_null(col_names: Sequence[str]) -> Column:
    """Build a predicate that checks all the given columns are non-null. Blank strings count as non-null."""
    return reduce(and_, (column(name).isNotNull() for name in col_names), F.lit(True))


@dataclass(frozen=True, eq=False)
class Entity:
    """The schema and cleaning rules for one record type.

    Attributes:
        name: The table name in the bronze and silver layers.
        route: Which of the run's stores the entity is written to.
        columns: The expected source columns. Extra columns pass through unchanged.
        key: The business key columns. Cleaning does not enforce this key.
        rules: The normalisation or parsing function for each column. Invalid values become null.
        required: Non-nullable columns. A row is rejected if any is null after the rules are applied.
        defaults: Fill values for nulls that remain after the rules are applied.
        derived: New columns, computed from the cleaned ones.
    """

    name: str
    route: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    rules: Mapping[str, Callable[[Column], Column]]
    required: tuple[str, ...]
    defaults: Mapping[str, object] = field(default_factory=dict)
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def cleaned_columns(self) -> tuple[str, ...]:
        """The expected columns after cleaning, including derived columns."""
        return (*self.columns, *self.derived)

    @cached_property
    def parsed(self) -> dict[str, Column]:
        """The parsing expression for each raw column that has a rule."""
        return {
            name: rule(column(name).cast("string")) for name, rule in self.rules.items()
        }

    @cached_property
    def accepted(self) -> Column:
        """The predicate that selects valid rows from the output of `typed`."""
        return all_not_null(self.required)

    @cached_property
    def _derived(self) -> dict[str, Column]:
        return {name: build_expr() for name, build_expr in self.derived.items()}

    def typed(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Apply the rules, fill defaults and add derived columns, without filtering any rows."""
        self._check_columns(raw)
        parsed = drop_metadata(raw, keep).withColumns(self.parsed)
        return fill_defaults(parsed, self.defaults).withColumns(self._derived)

    def clean(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the cleaned rows that pass validation. Duplicates are not removed."""
        return self.typed(raw, keep).filter(self.accepted)

    def rejects(self, raw: DataFrame) -> DataFrame:
        """Return the raw rows rejected by `clean`, annotated with the required columns that failed validation."""
        self._check_columns(raw)
        cols_to_check = [name for name in self.required if name not in self.defaults]
        failed_cols = [
            F.when(self.parsed.get(name, column(name)).isNull(), name)
            for name in cols_to_check
        ]
        return raw.withColumn(CAUSES_COLUMN, F.concat_ws(",", *failed_cols)).filter(
            F.col(CAUSES_COLUMN) != ""
        )

    def _check_columns(self, raw: DataFrame) -> None:
        missing = sorted({*self.rules, *self.required} - set(raw.columns))
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks the columns {', '.join(missing)}"
            )
