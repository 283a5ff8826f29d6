"""Scoring of arriving loans with a saved model.

The project's inputs are finite tables, so nothing here keeps state across records;
``score_stream`` applies a saved scoring pipeline to a streaming DataFrame of loans,
which Structured Streaming runs micro-batch by micro-batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
