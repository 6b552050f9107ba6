"""Table locations of one pipeline, and the source readers jobs start from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayline.config import configure_session, lake_for
from quayline.operators.events import decode_events, silver_events
from quayline.sources.erasures import name_after
from quayline.sources.topic import TopicSource, read_messages
from quayline.sources.versions import source_version


@dataclass(frozen=True)
class Lake:
    """Folders of the layered tables built from one source."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def bronze(self) -> str:
        return self.table("bronze")

    @property
    def silver(self) -> str:
        return self.table("silver")

    @property
    def dead_letter(self) -> str:
        return self.table("dead_letter")

    def gold(self, name: str) -> str:
        return self.table(f"gold/{name}")

    def export(self, name: str) -> str:
        return self.table(f"export/{name}")

    @property
    def registry(self) -> str:
        return self.table("registry")

    @property
    def prediction_log(self) -> str:
        return self.log_after(0)

    def log_after(self, erasures: int) -> str:
        """The prediction log once so many tenants have been erased."""
        return self.table(name_after("prediction_log", erasures))

    @property
    def erasures(self) -> str:
        return self.table("_erasures")

    def streamed(self, spark: SparkSession, name: str, growing: list[str], fixed: list[str] | None = None) -> "Streamed":
        """Where a stream over these source files keeps its table and its progress."""
        version = source_version(spark, self.table(f"_sources/{name}"), growing, fixed)
        return Streamed(self.table(f"stream/{name}/{version}"))


@dataclass(frozen=True)
class Streamed:
    """Folders of one stream and one version of its sources."""

    root: str

    def part(self, name: str) -> "Streamed":
        """A further stream over the same version of the sources."""
        return Streamed(f"{self.root}/{name}")

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def open_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """The lake for a source folder; also applies the jobs' session settings."""
    configure_session(spark)
    return Lake(lake_for(spark, tables_dir))


def bronze_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded envelopes of every message in the source folder's topic dump."""
    configure_session(spark)
    return decode_events(read_messages(spark, TopicSource.from_tables(tables_dir)))


def silver_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver events computed straight from the topic dump, without writes."""
    return silver_events(bronze_from_tables(spark, tables_dir))
