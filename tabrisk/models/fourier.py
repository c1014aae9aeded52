"""Random Fourier features (Rahimi and Recht, 2007) approximating the RBF
kernel exp(-gamma |x - y|^2), so a linear SVM on them approximates a kernel
SVM.  The projection is drawn from a seeded generator, so it is the same in
every task and after reloading."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def projection(dim: int, components: int, gamma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, components))
    b = rng.uniform(0.0, 2.0 * np.pi, size=components)
    return w, b


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol,
                            DefaultParamsReadable, DefaultParamsWritable):
    gamma = Param(Params._dummy(), "gamma", "RBF kernel width", TypeConverters.toFloat)
    components = Param(Params._dummy(), "components", "number of features", TypeConverters.toInt)
    dim = Param(Params._dummy(), "dim", "input dimension", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "projection seed", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="rff", gamma=1.0, components=200, dim=10, seed=7):
        super().__init__()
        self._setDefault(gamma=1.0, components=200, dim=10, seed=7)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        w, b = projection(self.getOrDefault(self.dim), self.getOrDefault(self.components),
                          self.getOrDefault(self.gamma), self.getOrDefault(self.seed))
        scale = np.sqrt(2.0 / w.shape[1])

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def rff(x: pd.Series) -> pd.Series:
            m = np.vstack(x.to_numpy())
            z = scale * np.cos(m @ w + b)
            return pd.Series(list(z))

        arr = vector_to_array(F.col(self.getInputCol()))
        return df.withColumn(self.getOutputCol(), array_to_vector(rff(arr)))
