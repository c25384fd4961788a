"""JDBC table storage for reporting tools that cannot read Parquet."""

import re
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tillhouse.functions.documents import document_text, wrap_oversize_numbers
from tillhouse.functions.names import DOCUMENT_COLUMN, column
from tillhouse.storage.scratch import materialized
from tillhouse.storage.warehouse import MissingTableError, sanitize_identifier

SETTINGS_PREFIX = "spark.tillhouse.jdbc."

_CAST_TO_TEXT_SQL = "RTRIM(CAST({} AS CHAR(40)))"
_MAX_WRITE_ATTEMPTS = 3
# Approximate number of rows sampled to compute the quantiles used as partition bounds.
_SAMPLE_SIZE = 1000


class _Dialect(NamedTuple):
    """Database-specific SQL fragments."""

    rename: str = "ALTER TABLE {schema}.{old} RENAME TO {new}"
    random: str = "RANDOM()"
    to_timestamp: str = "CAST({} AS TIMESTAMP)"
    from_timestamp: str = _CAST_TO_TEXT_SQL
    quote: str = '"'


_DIALECTS = {
    # Derby's timestamp casts depend on its JVM time zone; these functions do not.
    "derby": _Dialect(
        "RENAME TABLE {schema}.{old} TO {new}",
        to_timestamp=f"TIMESTAMP({_CAST_TO_TEXT_SQL})",
        from_timestamp="SUBSTR(CHAR({0}), 1, 11) || RTRIM(CHAR(HOUR({0}))) || ':' || RTRIM(CHAR(MINUTE({0}))) "
        "|| SUBSTR(CHAR({0}), 17)",
    ),
    "sqlserver": _Dialect(
        "EXEC sp_rename '{schema}.{old}', '{new}'",
        "RAND(CHECKSUM(NEWID()))",
        "CAST({} AS DATETIME2)",
    ),
    "mysql": _Dialect(
        "RENAME TABLE {schema}.{old} TO {schema}.{new}",
        "RAND()",
        "CAST({} AS DATETIME(6))",
        quote="`",
    ),
}


class JdbcStore:
    """Reads and overwrites `layer.name` tables over JDBC, using at most `connections` concurrent connections.

    `options` (user, password, batchsize, etc.) are passed to Spark's JDBC source and to direct connections.
    Timestamps are transferred as strings and converted in the database to avoid JDBC's JVM time zone conversion.
    Variant columns are stored as JSON strings, and `raw_data` is parsed back into a variant on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.name = url.split(":")[1]
        self._url = url
        self._dialect = _DIALECTS.get(self.name, _Dialect())
        self._options = {"batchsize": "10000", "fetchsize": "10000", **(options or {})}
        # Disable predicate pushdown for Derby, which cannot compare the CLOB columns Spark creates for strings.
        self._options.setdefault("pushDownPredicate", str(self.name != "derby").lower())
        self._connections = connections
        self._lock = threading.Lock()

    @classmethod
    def from_settings(
        cls, spark: SparkSession, or_in_memory: bool = False
    ) -> "JdbcStore":
        """The database that `spark.tillhouse.jdbc.url` names; other keys with that prefix are options.

        With `or_in_memory`, a single-process session that lacks the setting gets a private Derby database.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        if url is None:
            if (
                not or_in_memory
                or spark.sparkContext.master.partition("[")[0] != "local"
            ):
                raise ValueError(
                    f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
                )
            url = f"jdbc:derby:memory:tillhouse_{uuid.uuid4().hex};create=true"
        return cls(spark, url, options)

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the database."""
        with self._transaction() as connection:
            return _has_table(connection, *_parse_table_name(table))

    def replace(self, table: str, df: DataFrame) -> None:
        """Load a staging table in parallel, then swap it with the target in a single transaction.

        A task retried after committing inserts duplicates, so the staging table's row count is validated
        and the load is retried on a mismatch.
        """
        schema, name = _parse_table_name(table)
        with self._transaction() as connection:
            if not _has_schema(connection, schema):
                _execute(connection, f"CREATE SCHEMA {schema}")
        ts_cols = _get_columns_by_type(df.schema, TimestampNTZType)
        typed_df = df.withColumns(
            {
                c: document_text(column(c))
                for c in _get_columns_by_type(df.schema, VariantType)
            }
        )
        serialized_df = typed_df.withColumns(
            {c: column(c).cast("string") for c in ts_cols}
        )
        with self._staging_table(schema) as staging, self._staging_table(
            schema
        ) as converted:
            with materialized(serialized_df, "jdbc") as output_df:
                self._load(f"{schema}.{staging}", output_df)
            if ts_cols:
                empty_df = self.spark.createDataFrame([], typed_df.schema).coalesce(1)
                empty_df.write.jdbc(
                    self._url, f"{schema}.{converted}", properties=self._options
                )
            with self._transaction() as connection:
                if ts_cols:
                    exprs = self._selected(
                        df.columns, ts_cols, self._dialect.to_timestamp
                    )
                    _execute(
                        connection,
                        f"INSERT INTO {schema}.{converted} SELECT {exprs} FROM {schema}.{staging}",
                    )
                if _has_table(connection, schema, name):
                    _execute(connection, f"DROP TABLE {schema}.{name}")
                replacement = converted if ts_cols else staging
                _execute(
                    connection,
                    self._dialect.rename.format(
                        schema=schema, old=replacement, new=name
                    ),
                )

    def read(self, table: str) -> DataFrame:
        """Read a table using `query`. Tables written by other applications are also supported."""
        if not self.exists(table):
            raise MissingTableError(
                f"{table} does not exist in the {self.name} database"
            )
        return self.query(f"SELECT * FROM {'.'.join(_parse_table_name(table))}")

    def query(self, statement: str) -> DataFrame:
        """Run a SELECT statement in the database and read the result in parallel partitions.

        The statement is evaluated once per partition, so the source data must not change during the read.
        """
        subquery = f"({statement}) answer"
        schema = self.spark.read.jdbc(
            self._url, subquery, properties=self._options
        ).schema
        ts_cols = _get_columns_by_type(schema, TimestampType, TimestampNTZType)
        source = f"(SELECT {self._selected(schema.names, ts_cols, self._dialect.from_timestamp)} FROM {subquery}) spelled"
        predicates = self._disjoint_parts(source, schema)
        df = self.spark.read.jdbc(
            self._url, source, predicates=predicates, properties=self._options
        )
        conversions = {name: column(name).cast("timestamp_ntz") for name in ts_cols}
        if DOCUMENT_COLUMN in _get_columns_by_type(schema, StringType):
            conversions[DOCUMENT_COLUMN] = F.parse_json(
                wrap_oversize_numbers(F.col(DOCUMENT_COLUMN))
            )
        return df.select(
            *(
                conversions.get(name, column(name)).alias(name, metadata={})
                for name in schema.names
            )
        )

    def _disjoint_parts(self, source: str, schema: StructType) -> list[str]:
        """Build range predicates on the sample's highest-cardinality column. Every row matches exactly one."""
        keys = [
            self._quoted(name) for name in _get_columns_by_type(schema, NumericType)
        ]
        keys += [
            _CAST_TO_TEXT_SQL.format(self._quoted(name))
            for name in _get_columns_by_type(schema, StringType)
        ]
        row_count = self._count(source)
        if not keys or not row_count:
            return ["1 = 1"]
        exprs = ", ".join(f"{key} AS key{index}" for index, key in enumerate(keys))
        sample_sql = f"(SELECT {exprs} FROM {source} WHERE {self._dialect.random} * {row_count} < {_SAMPLE_SIZE}) drawn"
        sample = self.spark.read.jdbc(
            self._url, sample_sql, properties=self._options
        ).collect()
        # Restrict partition bounds to values that need no escaping in any dialect.
        safe_values = (
            [value for value in values if _is_safe_literal(value)]
            for values in zip(*sample, strict=True)
        )
        key, values = max(
            zip(keys, map(sorted, safe_values), strict=True),
            key=lambda pair: len(set(pair[1])),
        )
        step = max(-(-len(values) // self._connections), 1)
        if not (bounds := sorted(set(values[step::step]))):
            return ["1 = 1"]
        literals = (
            f"'{bound}'" if isinstance(bound, str) else bound for bound in bounds
        )
        when_clauses = " ".join(
            f"WHEN {key} < {literal} THEN {index}"
            for index, literal in enumerate(literals)
        )
        return [
            f"CASE {when_clauses} ELSE {len(bounds)} END = {index}"
            for index in range(len(bounds) + 1)
        ]

    def _selected(
        self, columns: Sequence[str], cast_cols: Sequence[str], cast_sql: str
    ) -> str:
        quoted = zip(columns, map(self._quoted, columns), strict=True)
        return ", ".join(
            f"{cast_sql.format(sql)} AS {sql}" if name in cast_cols else sql
            for name, sql in quoted
        )

    def _quoted(self, name: str) -> str:
        quote = self._dialect.quote
        return quote + name.replace(quote, 2 * quote) + quote

    def _load(self, table: str, df: DataFrame) -> None:
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.repartition(self._connections).write.jdbc(
                self._url, table, "overwrite", self._options
            )
            if self._count(table) == expected_count:
                return
        raise RuntimeError(
            f"{table} did not receive exactly {expected_count} rows in {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def _count(self, source: str) -> int:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {source}"
            )
            result_set.next()
            return result_set.getLong(1)

    @contextmanager
    def _staging_table(self, schema: str) -> Iterator[str]:
        """Yield a unique staging table name, and drop the table on exit if it still exists."""
        name = f"loading_{uuid.uuid4().hex[:16]}"
        try:
            yield name
        finally:
            with self._transaction() as connection:
                if _has_table(connection, schema, name):
                    _execute(connection, f"DROP TABLE {schema}.{name}")

    @contextmanager
    def _transaction(self) -> Iterator:
        """Open a transaction under a lock, since concurrent writes may race to create the same schema."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self._options)
        with self._lock, closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _get_columns_by_type(schema: StructType, *data_types: type) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, data_types)]


def _is_safe_literal(value: object) -> bool:
    return bool(
        re.fullmatch(
            r"[\w .@:-]*" if isinstance(value, str) else r"[\d.e+-]+",
            str(value),
            re.ASCII,
        )
    )


def _parse_table_name(table: str) -> list[str]:
    return [sanitize_identifier(part) for part in table.split(".", 1)]


def _execute(connection, statement: str) -> None:
    connection.createStatement().execute(statement)


def _normalize_identifier_case(connection, name: str) -> str:
    return (
        name.upper() if connection.getMetaData().storesUpperCaseIdentifiers() else name
    )


def _has_schema(connection, schema: str) -> bool:
    return _has_row(
        connection.getMetaData().getSchemas(
            None, _normalize_identifier_case(connection, schema)
        )
    )


def _has_table(connection, schema: str, name: str) -> bool:
    result_set = connection.getMetaData().getTables(
        None,
        _normalize_identifier_case(connection, schema),
        _normalize_identifier_case(connection, name),
        None,
    )
    return _has_row(result_set)


def _has_row(result_set) -> bool:
    try:
        return result_set.next()
    finally:
        result_set.close()
