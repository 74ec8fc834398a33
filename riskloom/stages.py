"""Base classes for estimators and transformers, and their persistence format.

Stages are dataclasses that are also ``pyspark.ml`` stages, so they can be used in a ``pyspark.ml.Pipeline``.
A fitted stage saves all its fields: small state as JSON, state that grows with the data as Parquet.
"""

import base64
import dataclasses
import importlib
import io
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from queue import SimpleQueue

import numpy as np
import pyarrow as pa
from pyspark import ml
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskloom.functions.frames import create_local_df
from riskloom.sources.buckets import BucketedTable
from riskloom.workspace import run_concurrently, store


class NotFittedError(ValueError):
    """Raised when an estimator is used where a fitted model is required."""


class Transformer(ml.Transformer, MLWritable, MLReadable):
    """A fitted or stateless stage. A row's output never depends on the other rows being transformed."""

    def __post_init__(self):
        super().__init__()

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class Estimator(ml.Estimator):
    """A stage that is fitted on training data."""

    def __post_init__(self):
        super().__init__()

    def fit_transform(self, df: DataFrame) -> tuple[Transformer, DataFrame]:
        """Fit on ``df`` and return the model and the transformed training rows."""
        model, transform_training_rows = self.fit_for_training(df)
        return model, transform_training_rows(df)

    def fit_for_training(
        self, df: DataFrame
    ) -> tuple[Transformer, Callable[[DataFrame], DataFrame]]:
        """Fit on ``df`` and return the model and a function that transforms those same training rows.

        Stages that must treat training rows differently from new ones, such as target encoding, override this.
        """
        model = self.fit(df)
        return model, model.transform

    def save(self, path: str):
        raise NotFittedError(
            f"{type(self).__name__} is not fitted; save the model that fit() returns."
        )


@dataclass
class Checkpoint:
    """Marks where a ``Chain`` materializes its rows, so later stages don't recompute them."""


@dataclass
class Chain(Estimator):
    """A pipeline of stages fitted sequentially.

    Unlike ``pyspark.ml.Pipeline``, it passes each stage's ``fit_transform`` output downstream. This prevents target
    leakage: later stages and the classifier never train on encodings that contain a row's own label.
    """

    stages: Sequence[Estimator | Transformer | Checkpoint]

    def _fit(self, df):
        return self._fit_stages(df)[0]

    def fit_transform(self, df):
        model, _, get_output = self._fit_stages(df)
        return model, get_output()

    def fit_for_training(self, df):
        model, transforms, _ = self._fit_stages(df)
        return model, partial(_in_turn, transforms)

    def fit_transform_both(
        self, df: DataFrame, new_df: DataFrame
    ) -> tuple["ChainModel", DataFrame, DataFrame]:
        """Return the model and both transformed inputs. Each stage transforms ``new_df`` while the next is fitted."""
        transform_queue = SimpleQueue()

        def fit():
            try:
                model, _, get_output = self._fit_stages(df, transform_queue.put)
                return model, get_output()
            finally:
                transform_queue.put(None)

        fit_result, new_output = run_concurrently(
            df.sparkSession,
            fit,
            lambda: _in_turn(iter(transform_queue.get, None), new_df),
        )
        return *fit_result, new_output

    def _fit_stages(
        self,
        df: DataFrame,
        on_transform_ready: Callable[[Callable], None] = lambda transform: None,
    ) -> tuple["ChainModel", list[Callable], Callable[[], DataFrame]]:
        """Fit the stages in order, building each output lazily because a transform may itself trigger Spark jobs."""
        models = []
        transforms = []
        get_output = lambda: df
        for stage in self.stages:
            input_df = get_output()
            if isinstance(stage, Checkpoint):
                on_transform_ready(store)
                get_output = partial(store, input_df)
                continue
            needs_fitting = isinstance(stage, Estimator)
            model, transform = (
                stage.fit_for_training(input_df)
                if needs_fitting
                else (stage, stage.transform)
            )
            on_transform_ready(model.transform)
            models.append(model)
            transforms.append(transform)
            get_output = partial(transform, input_df)
        return ChainModel(models), transforms, get_output


@dataclass
class ParallelStages(Estimator):
    """Independent stages that are fitted concurrently, each on the original input."""

    stages: Sequence[Estimator]

    def _fit(self, df):
        return ChainModel(
            run_concurrently(
                df.sparkSession, *(partial(stage.fit, df) for stage in self.stages)
            )
        )

    def fit_for_training(self, df):
        fit_tasks = (partial(stage.fit_for_training, df) for stage in self.stages)
        results = run_concurrently(df.sparkSession, *fit_tasks)
        return ChainModel([model for model, _ in results]), partial(
            _in_turn, [transform for _, transform in results]
        )


@dataclass
class ChainModel(Transformer):
    """Fitted stages, applied in order."""

    stages: Sequence[Transformer]

    def _transform(self, df):
        return _in_turn([stage.transform for stage in self.stages], df)


def _in_turn(
    transforms: Iterable[Callable[[DataFrame], DataFrame]], df: DataFrame
) -> DataFrame:
    for transform in transforms:
        df = transform(df)
    return df


class _Writer(MLWriter):
    def __init__(self, stage: Transformer):
        super().__init__()
        self.stage = stage
        self.writers: list[Callable[[str], object]] = []

    def saveImpl(self, path: str) -> None:
        state = self._encode(self.stage)
        write_tasks = (
            partial(write_fn, f"{path}/tables/{index}")
            for index, write_fn in enumerate(self.writers)
        )
        run_concurrently(self.sparkSession, *write_tasks)
        # Write metadata last, so its presence marks a complete save. pyspark.ml resolves the reader from "class".
        metadata = {
            "class": f"{type(self.stage).__module__}.{type(self.stage).__name__}",
            "state": state,
        }
        create_local_df(
            self.sparkSession, [[json.dumps(metadata)]], "value string"
        ).write.text(f"{path}/metadata")

    def _table(self, write_fn: Callable[[str], object], **metadata) -> dict:
        self.writers.append(write_fn)
        return {"table": len(self.writers) - 1, **metadata}

    def _encode(self, value):
        if isinstance(value, DataFrame):
            return self._table(value.write.parquet)
        if isinstance(value, BucketedTable):
            bucket_spec = {"column": value.column, "n_buckets": value.n_buckets}
            return self._table(
                partial(BucketedTable.write, value.rows, **bucket_spec),
                hashing=bucket_spec,
            )
        if isinstance(value, pa.Table):
            return self._table(
                self.sparkSession.createDataFrame(value).write.parquet, is_local=True
            )
        if isinstance(value, np.ndarray):
            np.save(buffer := io.BytesIO(), value, allow_pickle=False)
            return {"array": base64.b64encode(buffer.getvalue()).decode()}
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: self._encode(getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
            return {
                "module": type(value).__module__,
                "class": type(value).__name__,
                "fields": fields,
            }
        if isinstance(value, dict):
            return {
                "entries": [[key, self._encode(item)] for key, item in value.items()]
            }
        if isinstance(value, list | tuple):
            return [self._encode(item) for item in value]
        return value


class _Reader(MLReader):
    def __init__(self, expected_type: type):
        super().__init__()
        self.expected = expected_type

    def load(self, path: str) -> Transformer:
        stage = self._decode(
            DefaultParamsReader.loadMetadata(path, self.sparkSession)["state"], path
        )
        if not isinstance(stage, self.expected):
            raise TypeError(
                f"{path} holds a {type(stage).__name__}, not a {self.expected.__name__}."
            )
        return stage

    def _decode(self, value, path: str):
        match value:
            case {"table": index, "hashing": bucket_spec}:
                return BucketedTable.read(
                    self.sparkSession, f"{path}/tables/{index}", **bucket_spec
                )
            case {"table": index, "is_local": True}:
                return self.sparkSession.read.parquet(
                    f"{path}/tables/{index}"
                ).toArrow()
            case {"array": encoded}:
                return np.load(io.BytesIO(base64.b64decode(encoded)))
            case {"table": index}:
                return self.sparkSession.read.parquet(f"{path}/tables/{index}")
            case {"module": module, "class": name, "fields": fields}:
                return _resolve_allowed_class(module, name)(
                    **{key: self._decode(item, path) for key, item in fields.items()}
                )
            case {"entries": entries}:
                return {key: self._decode(item, path) for key, item in entries}
            case list():
                return [self._decode(item, path) for item in value]
        return value


def _resolve_allowed_class(module: str, name: str) -> type:
    """Resolve a saved class name, allowing only this package's dataclasses.

    This blocks arbitrary Python code. Stages with formulas still run their saved SQL, so only load trusted models.
    """
    cls = (
        getattr(importlib.import_module(module), name, None)
        if module.startswith(f"{__package__}.")
        else None
    )
    if not dataclasses.is_dataclass(cls):
        raise ValueError(f"{module}.{name} is not a stage of this package.")
    return cls
