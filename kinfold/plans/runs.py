"""Batching several runs of one algorithm into the same Spark jobs, using an extra key column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when


class Runs:
    """One run for each of the distinct `values` of a parameter, such as a seed. The column `name` identifies the run."""

    def __init__(self, name: str, values: Sequence[int] | Sequence[str]):
        self.name = name
        self.values = list(dict.fromkeys(values))
        if not self.values:
            raise ValueError(f"at least one {name} is needed")

    def __len__(self) -> int:
        return len(self.values)

    def array(self) -> Column:
        """Return the values as an array literal."""
        return lit(self.values).cast(
            "array<string>" if isinstance(self.values[0], str) else "array<bigint>"
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per run."""
        return df.withColumn(self.name, explode(self.array()))

    def side_by_side(self, column: str) -> Column:
        """Return an aggregate that pivots a group's single `column` value per run into an array, in `array` order."""
        return F.array(
            *(
                F.max(when(col(self.name) == value, col(column)))
                for value in self.values
            )
        )
