"""Save and load fitted models. Each gets a new directory, so one in use is never overwritten."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from starmart.storage.files import Location


def save_model(model: PipelineModel, model_dir: Location) -> None:
    model.save((model_dir / "stages").path)


def load_model(model_dir: Location) -> PipelineModel:
    return PipelineModel.load((model_dir / "stages").path)
