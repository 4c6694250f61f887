"""Save and load small trained models as JSON on any filesystem that Spark can access."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from tillwatch.storage import Folder, new_edition


def save_model(spark: SparkSession, path: str, kind: str, model_data: dict) -> None:
    """Write ``model_data`` as a new version of ``path``. Arrays are stored as nested lists."""
    with new_edition(spark, path) as staging_path:
        payload = json.dumps(model_data, default=np.ndarray.tolist)
        Folder(spark, staging_path).write_text(f"{kind}.json", payload)


def load_model(spark: SparkSession, path: str, kind: str) -> dict:
    folder = Folder(spark, path)
    if not folder.exists(f"{kind}.json"):
        raise FileNotFoundError(f"{path} holds no {kind} model")
    return json.loads(folder.read_text(f"{kind}.json"))
