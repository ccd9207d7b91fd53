"""seawake: vessel-traffic analytics on Spark.

A library of DataFrame operators and MLlib jobs over AIS position reports:
normalising and cleaning the raw feed, per-vessel summaries, trajectory
features, port tagging and port detection, traffic flows, fleet statistics,
validated ingestion of submitted payloads, behaviour clustering, vessel-type
classification and short-horizon position forecasts.

Layout:
  sources/    reading tables and payloads, writing stores and exports
  functions/  column expressions (geo, codes, statistics tails)
  operators/  DataFrame -> DataFrame building blocks
  learning/   MLlib pipelines, splits and metrics
  streaming/  Structured Streaming jobs
  plans/      end-to-end jobs: (spark, data_dir) -> DataFrame
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
