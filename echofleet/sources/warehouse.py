"""The warehouse: named tables of the star schema in a table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echofleet import schemas
from echofleet.session import run_folder
from echofleet.sources.tables import TableStore

DIM_PATIENTS = "dim_patients"
FACT_EXAMS = "fact_exams"
FACT_TELEMETRY = "fact_telemetry"


class Warehouse(TableStore):
    """Tables of one warehouse. ``for_landing`` names the default location."""

    @classmethod
    def for_landing(cls, spark: SparkSession, landing_dir: str) -> "Warehouse":
        return cls(spark, f"{run_folder(spark, landing_dir)}/warehouse")

    def patients(self) -> DataFrame:
        return self.read(DIM_PATIENTS, _with_lines(schemas.DIM_PATIENTS)).select(
            *[f.name for f in schemas.DIM_PATIENTS.fields])

    def exams(self) -> DataFrame:
        return self.read(FACT_EXAMS, _with_lines(schemas.FACT_EXAMS)).select(
            *[f.name for f in schemas.FACT_EXAMS.fields])

    def telemetry(self) -> DataFrame:
        return self.read(FACT_TELEMETRY, _telemetry_storage()).select(
            *[f.name for f in schemas.FACT_TELEMETRY.fields])

    def telemetry_stored(self) -> DataFrame:
        """Telemetry with its storage column ``reading_date`` for pruning."""
        return self.read(FACT_TELEMETRY, _telemetry_storage())

    def materialize(self, name: str, build, sources: list[str], partition_by: list[str] | None = None,
                    sort_by: list[str] | None = None, params: dict | None = None) -> DataFrame:
        """A derived table, rebuilt only when the rows of a source table have changed.

        ``build`` returns the DataFrame to store; the stored table is read back,
        so callers reuse written data instead of recomputing its lineage.
        """
        stamp = {s: self.version(s).content() for s in sources}
        wanted = {"sources": stamp, "params": params or {}}
        v = self.version(name)
        if v is None or v.meta.get("built_from") != wanted:
            self.replace(name, build(), partition_by=partition_by, sort_by=sort_by, meta={"built_from": wanted})
        return self.read(name)

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"


def _with_lines(schema):
    from pyspark.sql import types as T
    return T.StructType(list(schema.fields) + [
        T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())])


def _telemetry_storage():
    from pyspark.sql import types as T
    return T.StructType(list(schemas.FACT_TELEMETRY.fields) + [T.StructField("reading_date", T.DateType())])
