"""Reusable scalar SQL UDFs. Spark inlines their bodies, so there is no call overhead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from brookmill.sqltext import literal, quote


@dataclass(frozen=True)
class SqlFunction:
    """A typed SQL UDF definition, for example `SqlFunction("twice", "n INT", "INT", "2 * n")`."""

    name: str
    parameters: str
    returns: str
    body: str

    def register(self, spark: SparkSession, database: str | None = None) -> None:
        """Create or replace the function in `database`, or as a temporary function if no database is given."""
        target = (
            f"FUNCTION {quote(database)}.{self.name}"
            if database
            else f"TEMPORARY FUNCTION {self.name}"
        )
        spark.sql(
            f"CREATE OR REPLACE {target}({self.parameters}) RETURNS {self.returns} RETURN {self.body}"
        )


NAME_LENGTH = SqlFunction("get_name_length", "name STRING", "INT", "char_length(name)")


def build_domain_url_function(prefix: str) -> SqlFunction:
    """`get_url(email)`: `prefix` followed by the text between the first and any second @; null without an @."""
    body = f"CASE WHEN contains(email, '@') THEN {literal(prefix)} || split_part(email, '@', 2) END"
    return SqlFunction("get_url", "email STRING", "STRING", body)
