"""Locating tokenizer files and broadcasting them to executors."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from keepline.sources.files import Location
from keepline.sources.schemas import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 * 2**20


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the file's path in ``folder``, defaulting to the local directory set in ``TOKENIZER_DIR``."""
    if folder is not None:
        return f"{folder.rstrip('/')}/{file_name}"
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise InputError(
            f"name the folder that holds {file_name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"file:{os.path.abspath(os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], file_name))}"


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the file's content so that executors do not need a local copy."""
    content = Location(spark, path).read_bytes()
    if len(content) > MAX_FILE_BYTES:
        raise InputError(f"{path} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(content)
