"""citylake: city open-data analytics on Spark.

Transit schedules and live arrival predictions, rider posts, weather and
heart-rate feeds, and open-data catalogue harvests, all expressed as
DataFrame and Structured Streaming transformations.

Layout:
  sources/    typed readers of landed tables, message decoders, snapshot writers
  functions/  column-expression helpers (text cleaning, service times, codes)
  operators/  DataFrame -> DataFrame transformations (reports, entities, summaries)
  plans/      jobs: read the tables under a root folder and run an operator chain
  streaming/  Structured Streaming ingest and board refresh
"""

__version__ = "0.1.0"
