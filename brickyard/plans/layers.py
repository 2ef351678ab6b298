"""One load's view of the warehouse layers, built lazily and shared between queries.

Each table is built once per ``Layers`` object, so a report that runs several
checks over the same silver or gold table reuses one DataFrame (and the
checkpointed slices inside it) instead of rebuilding it per check.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brickyard.plans.common import DEFAULT_AS_OF
from brickyard.plans.gold import Star, build_star
from brickyard.plans.silver import BUILDERS
from brickyard.schemas import SOURCE_TABLES
from brickyard.session import checkpointed
from brickyard.sources.extracts import read_extract


class Layers:
    """Bronze, silver and gold DataFrames of one load, from raw extracts in ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF,
                 bronze_tables: dict[str, DataFrame] | None = None,
                 silver_tables: dict[str, DataFrame] | None = None, star: Star | None = None, stage: bool = False):
        """``stage`` materialises each silver table once (in the shared checkpoint folder) for jobs
        that read the same table in several branches, instead of rebuilding it per branch. Order lines are left out: each line is
        cleansed by itself, which costs less than storing all of them."""
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of
        self.stage = stage
        self._bronze = dict(bronze_tables or {})
        self._silver: dict[str, DataFrame] = dict(silver_tables or {})
        self._star = star

    def bronze(self, name: str) -> DataFrame:
        if name not in self._bronze:
            self._bronze[name] = read_extract(self.spark, self.source_dir, name)
        return self._bronze[name]

    def silver(self, name: str) -> DataFrame:
        if name not in self._silver:
            built = BUILDERS[name](self.bronze(name), self.as_of)
            self._silver[name] = checkpointed(built) if self.stage and name != "crm_sales_details" else built
        return self._silver[name]

    @cached_property
    def star(self) -> Star:
        return self._star or build_star({name: self.silver(name) for name in SOURCE_TABLES})
