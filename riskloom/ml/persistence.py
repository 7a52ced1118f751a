"""Save and load pipeline stages whose fitted state may be large enough to need a DataFrame."""

import json

from pyspark.ml import PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.util import DefaultParamsReader, MLReadable, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.session import map_concurrently
from riskloom.sources.filesystem import list_dir

# Expected entries in the directory of a saved Spark ML stage or `Persistable`.
_STAGE_CONTENTS = {"data", "metadata", "table"}


def declare_param(name: str, doc: str) -> Param:
    """Declare a Spark ML parameter on a stage class. Its values must be JSON-serialisable."""
    return Param(Params._dummy(), name, doc)


class Persistable(Params, MLReadable, MLWritable):
    """Mixin for saving a stage on its own or inside a `Pipeline` or `PipelineModel`.

    Params are stored in Spark ML's metadata file. State that grows with the data belongs in
    `table`, which is written alongside it as Parquet without being collected to the driver.
    """

    table: DataFrame | None = None

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


def _write_metadata(
    spark: SparkSession, stage: Params, path: str, **extra_metadata
) -> None:
    """Write Spark ML's metadata file, avoiding PySpark's writer and its Python task per core."""
    metadata = {
        "class": f"{type(stage).__module__}.{type(stage).__name__}",
        "uid": stage.uid,
        "sparkVersion": spark.version,
        "defaultParamMap": {},
        **extra_metadata,
    }
    metadata_df = spark.range(1, numPartitions=1).select(lit(json.dumps(metadata)))
    metadata_df.write.mode("overwrite").text(f"{path}/metadata")


def save_stage(spark: SparkSession, stage: MLWritable, path: str) -> None:
    """Save a stage, overwriting any stage already at `path`.

    Raises `FileExistsError` if `path` contains anything else.
    """
    if not _STAGE_CONTENTS.issuperset(list_dir(spark, path)):
        raise FileExistsError(
            f"Refusing to overwrite {path}, which is not a saved model"
        )
    stage.write().session(spark).overwrite().save(path)


def save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save the stages concurrently in `PipelineModel.load` format, replacing any existing model.

    The stage list is written last, so a failure before then leaves the previous model active.
    """
    stages = model.stages

    def save_stage_at(index: int) -> None:
        stage = stages[index]
        stage_path = PipelineSharedReadWrite.getStagePath(
            stage.uid, index, len(stages), f"{path}/stages"
        )
        save_stage(spark, stage, stage_path)

    map_concurrently(spark, save_stage_at, range(len(stages)))
    pipeline_params = {
        "stageUids": [stage.uid for stage in stages],
        "language": "Python",
    }
    _write_metadata(spark, model, path, paramMap=pipeline_params)


class _StageWriter(MLWriter):
    def __init__(self, stage: Persistable):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self.stage
        has_table = self.stage.table is not None
        if has_table:
            stage.table.write.parquet(f"{path}/table")
        params = {param.name: value for param, value in stage.extractParamMap().items()}
        _write_metadata(
            self.sparkSession, stage, path, paramMap=params, hasTable=has_table
        )


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> Persistable:
        expected_class = f"{self.cls.__module__}.{self.cls.__name__}"
        metadata = self.loadMetadata(path, self.sparkSession, expected_class)
        stage = self.cls()
        self.getAndSetParams(stage, metadata)
        if metadata["hasTable"]:
            stage.table = self.sparkSession.read.parquet(f"{path}/table")
        return stage
