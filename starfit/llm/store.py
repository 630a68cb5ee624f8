"""Model persistence, so that later batches can be scored consistently and without labels.

Models are stored as plain arrays and never pickled, so loading one cannot execute code.
"""

from __future__ import annotations

import io
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from starfit.llm.kernels.language import LanguageModel
from starfit.llm.kernels.quality import FourierFeatures, QualityModel
from starfit.llm.kernels.toxicity import ToxicityModel
from starfit.sources.versions import VersionedFolder

Model = LanguageModel | QualityModel | ToxicityModel
MODEL_KINDS = {
    LanguageModel: "language",
    QualityModel: "quality",
    ToxicityModel: "toxicity",
}
CHUNK_BYTES = 2**19


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Publish a model as a new version. An interrupted save leaves the previous version active."""
    arrays, buffer = {}, io.BytesIO()
    for name, value in asdict(model).items():
        is_nested = isinstance(value, dict)
        arrays |= (
            {f"{name}.{key}": value[key] for key in value}
            if is_nested
            else {name: value}
        )
    np.savez(buffer, **arrays)
    data = buffer.getvalue()
    offsets = range(0, len(data), CHUNK_BYTES)
    chunks = pa.table(
        {"start": offsets, "piece": [data[i : i + CHUNK_BYTES] for i in offsets]}
    )
    tables = {"arrays": spark.createDataFrame(chunks)}
    VersionedFolder(spark, folder).publish(tables, {"kind": MODEL_KINDS[type(model)]})


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest complete model version from a folder."""
    version = VersionedFolder(spark, folder).latest()
    if (kind := version.notes.get("kind")) not in MODEL_KINDS.values():
        raise ValueError(f"{folder} holds no model of texts")
    chunks = version.read("arrays").toArrow().sort_by("start")["piece"].to_pylist()
    fields: dict[str, Any] = {}
    for path, array in np.load(
        io.BytesIO(b"".join(chunks)), allow_pickle=False
    ).items():
        parent, _, name = path.rpartition(".")
        target = fields.setdefault(parent, {}) if parent else fields
        target[name] = array if array.ndim else array.item()
    if kind == "language":
        return LanguageModel(tuple(fields.pop("languages").tolist()), **fields)
    if kind == "quality":
        return QualityModel(FourierFeatures(**fields.pop("features")), **fields)
    return ToxicityModel(**fields)
