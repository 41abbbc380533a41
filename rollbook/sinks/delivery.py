"""Delivery to external systems, optionally isolating their failures from the other outputs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.sinks.store import Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Destination:
    """An external sink that receives each batch of rows.

    With `on_error="fail"`, an error aborts the batch, which is retried on restart. With `"continue"`,
    the batch proceeds and the rows are appended to the `<name>-failures` log along with the error.
    In both modes a row may be delivered more than once, so the destination should upsert by key.
    """

    name: str
    write: Callable[[DataFrame], object]
    on_error: Literal["fail", "continue"] = "fail"

    @property
    def failure_log(self) -> str:
        return f"{self.name}-failures"

    def deliver(self, df: DataFrame, transaction: Transaction) -> None:
        try:
            self.write(df)
        except Exception as error:
            if self.on_error != "continue":
                raise
            log.warning("Writing to %s failed, carrying on: %s", self.name, error)
            transaction.write(
                self.failure_log,
                df.withColumn("error", lit(f"{type(error).__name__}: {error}")),
            )


def data_source_writer(
    source_format: str, options: dict[str, str]
) -> Callable[[DataFrame], None]:
    """Return a writer that appends to any Spark data source.

    Append semantics depend on the source: the Cassandra connector, for example, upserts by primary key.
    """

    def write(df: DataFrame) -> None:
        df.write.format(source_format).options(**options).mode("append").save()

    return write
