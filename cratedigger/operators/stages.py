"""The preparation of audio features as stages of a ``pyspark.ml`` pipeline, fitted per group and saved with it.

A pipeline of these stages learns, for each radar or other group, how to fill and scale its
features, and applies the same values to new tracks after it is loaded again::

    columns = {"groupCols": ["radar_name"], "inputCols": MODEL_FEATURES}
    model = Pipeline(stages=[GroupImputer(**columns), GroupScaler(**columns), SmallValues(inputCols=MODEL_FEATURES)]).fit(rows)
    model.write().overwrite().save(path)
    PipelineModel.load(path).transform(new_rows)
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedigger.operators.features import (SQUASH_THRESHOLD, fill_values, fill_with, population_stats, scale_with,
                                            squashed)


class HasGroupCols(Params):
    groupCols = Param(Params._dummy(), "groupCols", "columns that name the group of a row", TypeConverters.toListString)


class GroupModelWriter(MLWriter):
    def __init__(self, instance: GroupModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.values.write.parquet(f"{path}/values")


class GroupModelReader(MLReader):
    def __init__(self, cls: type[GroupModel]):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> GroupModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.cls(self.sparkSession.read.parquet(f"{path}/values"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class GroupModel(Model, HasGroupCols, HasInputCols, MLWritable, MLReadable):
    """A fitted stage: ``values`` holds one row per group. Rows of a group that it wasn't fitted on get nulls."""

    def __init__(self, values: DataFrame):
        super().__init__()
        self.values = values

    def write(self) -> MLWriter:
        return GroupModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return GroupModelReader(cls)


class GroupImputerModel(GroupModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return fill_with(dataset, self.values, self.getOrDefault("groupCols"), self.getInputCols())


class GroupScalerModel(GroupModel):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return scale_with(dataset, self.values, self.getOrDefault("groupCols"), self.getInputCols())


class GroupImputer(Estimator, HasGroupCols, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with a value of their group: ``strategy`` is constant, mean or most_frequent."""

    strategy = Param(Params._dummy(), "strategy", "constant, mean or most_frequent", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, groupCols: list[str] | None = None, inputCols: list[str] | None = None, strategy: str = "mean"):
        super().__init__()
        self._setDefault(strategy="mean")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> GroupImputerModel:
        values = fill_values(dataset, self.getOrDefault("groupCols"), self.getInputCols(), self.getOrDefault("strategy"))
        return self._copyValues(GroupImputerModel(values))


class GroupScaler(Estimator, HasGroupCols, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Scales columns by the mean and the population deviation of their group."""

    @keyword_only
    def __init__(self, *, groupCols: list[str] | None = None, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> GroupScalerModel:
        return self._copyValues(GroupScalerModel(population_stats(dataset, self.getOrDefault("groupCols"), self.getInputCols())))


class RoundedValues(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Rounds columns, so that the last digits of a learnt mean don't decide what counts as small."""

    decimals = Param(Params._dummy(), "decimals", "digits kept after the point", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, decimals: int = 9):
        super().__init__()
        self._setDefault(decimals=9)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: F.round(c, self.getOrDefault("decimals")) for c in self.getInputCols()})


class SmallValues(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Sets nulls and values strictly inside plus or minus ``threshold`` to 0."""

    threshold = Param(Params._dummy(), "threshold", "values nearer to 0 become 0", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, threshold: float = SQUASH_THRESHOLD):
        super().__init__()
        self._setDefault(threshold=SQUASH_THRESHOLD)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return squashed(dataset, self.getInputCols(), self.getOrDefault("threshold"))
