"""Extracts from relational sources: find a table by candidate names, read
it whole (in parallel ranges over JDBC), or push a caller's query down to the
source; every row is stamped with lineage."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import RunContext
from ..operators.silver import EXTRACTED_AT, RUN_ID, SOURCE_TABLE


class RelationalSource(Protocol):
    def tables(self, schema: str) -> list[str]: ...

    def read_table(self, schema: str, table: str) -> DataFrame: ...

    def read_query(self, sql: str, schema: str | None = None) -> DataFrame: ...


class JdbcSource:
    """A database reached over JDBC. Tables are listed from
    ``information_schema``; a whole-table read is split into
    ``num_partitions`` ranges of ``partition_column`` when given, so
    executors scan in parallel."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 partition_column: str | None = None, num_partitions: int = 8):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.partition_column = partition_column
        self.num_partitions = num_partitions

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def tables(self, schema: str) -> list[str]:
        literal = schema.replace("'", "''")
        sql = f"SELECT table_name FROM information_schema.tables WHERE table_schema = '{literal}'"
        return [r[0] for r in self._reader().option("query", sql).load().collect()]

    def read_table(self, schema: str, table: str) -> DataFrame:
        name = f'"{schema}"."{table}"'
        reader = self._reader().option("dbtable", name)
        if self.partition_column:
            col = self.partition_column
            bounds = self._reader().option("query", f'SELECT MIN("{col}") AS lo, MAX("{col}") AS hi FROM {name}').load().first()
            if bounds and bounds["lo"] is not None:
                reader = (
                    reader.option("partitionColumn", col)
                    .option("lowerBound", str(bounds["lo"]))
                    .option("upperBound", str(bounds["hi"]))
                    .option("numPartitions", str(self.num_partitions))
                )
        return reader.load()

    def read_query(self, sql: str, schema: str | None = None) -> DataFrame:
        """The database resolves names; a query names other schemas itself."""
        return self._reader().option("query", sql).load()


class CatalogSource:
    """Tables already available to Spark (for example Parquet datasets),
    grouped by schema. Queries run in Spark SQL, with each table visible
    under its bare name."""

    def __init__(self, spark: SparkSession, tables: dict[str, dict[str, DataFrame]]):
        self.spark = spark
        self._tables = tables

    def tables(self, schema: str) -> list[str]:
        return list(self._tables.get(schema, {}))

    def read_table(self, schema: str, table: str) -> DataFrame:
        return self._tables[schema][table]

    def read_query(self, sql: str, schema: str | None = None) -> DataFrame:
        """Run a query over the tables of one schema, or of all if no two of
        them share a name."""
        chosen = [schema] if schema else list(self._tables)
        names = [name for s in chosen for name in self._tables[s]]
        if repeated := sorted({n for n in names if names.count(n) > 1}):
            raise ValueError(f"name the schema of the query: {', '.join(repeated)} is in several")
        for s in chosen:
            for name, df in self._tables[s].items():
                df.createOrReplaceTempView(name)
        return self.spark.sql(sql)


class TableNotFound(LookupError):
    pass


def find_table(source: RelationalSource, candidates: list[str], schemas: list[str]) -> tuple[str, str]:
    """The first table matching a candidate: schemas are the outer loop and
    names the inner; names match ignoring case, an exact match preferred."""
    seen: dict[str, list[str]] = {}
    for schema in schemas:
        tables = source.tables(schema)
        seen[schema] = tables
        for cand in candidates:
            if cand in tables:
                return schema, cand
            folded = [t for t in tables if t.lower() == cand.lower()]
            if folded:
                return schema, folded[0]
    listing = "; ".join(f"{s}: {', '.join(sorted(t))}" for s, t in seen.items())
    raise TableNotFound(f"none of {candidates} found in schemas {schemas}; tables seen: {listing}")


def stamp(df: DataFrame, ctx: RunContext, source_table: str) -> DataFrame:
    return df.withColumns(
        {RUN_ID: F.lit(ctx.run_id), SOURCE_TABLE: F.lit(source_table), EXTRACTED_AT: ctx.now_literal()}
    )


def extract_table(source: RelationalSource, candidates: list[str], schemas: list[str], ctx: RunContext) -> DataFrame:
    """Whole-table extract of the first matching table, with lineage."""
    schema, table = find_table(source, candidates, schemas)
    return stamp(source.read_table(schema, table), ctx, f"{schema}.{table}")


def extract_query(source: RelationalSource, sql: str, ctx: RunContext, schema: str | None = None) -> DataFrame:
    """Extract with a caller's query, so filters and joins run in the
    source; lineage names the source table 'query'."""
    return stamp(source.read_query(sql, schema), ctx, "query")
