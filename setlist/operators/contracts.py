"""Schema contracts: the expected columns and Spark DDL types of a published table.

Comparing a contract is metadata work on the driver (a schema against a small contract
table); it never scans the data. ``DataFrame.to(schema)`` is not used because it fills,
drops and widens columns instead of reporting them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROBLEM_SCHEMA = "column_name string, expected string, actual string, problem string"


class ContractError(ValueError):
    """Raised when a table does not match its enforced contract."""

    def __init__(self, table: str, problems: Sequence[tuple]):
        self.problems = list(problems)
        lines = ", ".join(f"{p[0]} ({p[3]}: expected {p[1]}, actual {p[2]})" for p in problems)
        super().__init__(f"{table} breaks its contract: {lines}")


@dataclass(frozen=True)
class ContractColumn:
    ordinal: int
    column_name: str
    data_type: str
    description: str | None = None


def normalize_type(ddl: str) -> str:
    """Canonical DDL text of a type, e.g. ``ARRAY<STRING>`` -> ``array<string>``."""
    try:
        return T.DataType.fromDDL(ddl).simpleString()
    except Exception:
        return "".join(ddl.split()).lower()


def contract_from_table(contract: DataFrame, model: str) -> list[ContractColumn]:
    """The columns of one model from a contract table (model, ordinal, column_name,
    data_type, description), in ordinal order. Repeated rows are copies and count once."""
    rows = (
        contract.where(contract["model"] == model)
        .select("ordinal", "column_name", "data_type", "description")
        .collect()
    )
    # Repeated rows are copies; dropping them here avoids a shuffle for a tiny table.
    unique = dict.fromkeys(ContractColumn(*r) for r in rows)
    return sorted(unique, key=lambda c: (c.ordinal, c.column_name))


def schema_problems(
    schema: T.StructType, expected: Sequence[ContractColumn]
) -> list[tuple[str, str | None, str | None, str]]:
    """(column_name, expected, actual, problem) for every mismatch: ``missing``, ``extra``
    or ``type``. Column order and nullability are ignored; names compare exactly."""
    want = {c.column_name: normalize_type(c.data_type) for c in expected}
    have = {f.name: f.dataType.simpleString() for f in schema.fields}
    problems: list[tuple[str, str | None, str | None, str]] = []
    for name, ddl in want.items():
        if name not in have:
            problems.append((name, ddl, None, "missing"))
        elif have[name] != ddl:
            problems.append((name, ddl, have[name], "type"))
    for name, ddl in have.items():
        if name not in want:
            problems.append((name, None, ddl, "extra"))
    return problems


def contract_check(
    spark: SparkSession, schema: T.StructType, expected: Sequence[ContractColumn]
) -> DataFrame:
    """The mismatches as a DataFrame: column_name, expected, actual, problem."""
    return spark.createDataFrame(schema_problems(schema, expected), PROBLEM_SCHEMA)


def enforce_contract(table: str, schema: T.StructType, expected: Sequence[ContractColumn]) -> None:
    """Raises ``ContractError`` when the schema breaks the contract."""
    problems = schema_problems(schema, expected)
    if problems:
        raise ContractError(table, problems)
