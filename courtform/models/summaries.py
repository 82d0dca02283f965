"""Strip training summaries from fitted MLlib models so they can be serialized and sent to executors."""

from typing import TypeVar

from pyspark.ml import Model
from pyspark.sql import SparkSession

from courtform.storage.scratch import scratch_path

Fitted = TypeVar("Fitted", bound=Model)


def without_summary(spark: SparkSession, model: Fitted) -> Fitted:
    """Save and reload the model to drop its training summary.

    A regression or forest summary references the SparkSession and is serialized into tasks with the model. In
    Spark 4.1 this fails once the session has used an ``Observation``, for example to count rows during a write.
    """
    model.save(path := scratch_path(spark, "model"))
    return type(model).load(path)
