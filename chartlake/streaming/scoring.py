"""Scoring submitted requests as they arrive.

The bundle is loaded once when the stream starts; its models and parameters
become part of the streaming plan, so no row loads anything.  Scoring is
stateless, and the file sink's commit log writes each micro-batch exactly
once, so a restart from the checkpoint neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartlake.plans.models import Bundle
from chartlake.plans.scoring import score_requests
from chartlake.schema import SCORING_REQUEST_SCHEMA


def stream_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Submitted requests as a stream of arriving files."""
    return spark.readStream.schema(SCORING_REQUEST_SCHEMA).format(fmt).load(path)


def start_scoring_stream(spark: SparkSession, requests_path: str, bundle: Bundle,
                         words: dict[str, list[str]], output_path: str, checkpoint_path: str,
                         fmt: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Score arriving requests into a Parquet folder keyed by request id."""
    scored = score_requests(stream_requests(spark, requests_path, fmt), words, bundle)
    writer = (scored.writeStream.format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
