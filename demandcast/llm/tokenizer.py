"""Broadcast a tokenizer to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from demandcast.llm.kernels.encoder import Encoder

DEFAULT_TOKENIZER = "word_bpe_49k.json"


class SharedTokenizer:
    """A ``tokenizers`` JSON file that is read on the driver, broadcast, and loaded once per Python worker.

    If no path is given, the default tokenizer is read from the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        tokenizer_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
        )
        self._state = spark.sparkContext.broadcast(
            {"definition": tokenizer_file.read_text(encoding="utf-8")}
        )

    def encoder(self) -> Encoder:
        """Return this process's encoder. Workers cache broadcast values across tasks, so its word cache is reused."""
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]
