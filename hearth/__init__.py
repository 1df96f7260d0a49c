"""hearth: census and housing-demand analytics on Apache Spark.

Long-format statistical cubes (one row per statistic, year, area and
dimension members, with a single ``value``) are cleaned, sliced, pivoted
and combined into demographic indicators -- headship rates, household
size, dwelling mix, population change -- and from those into household
size forecasts and housing-demand estimates.

Everything is a plain function from DataFrames to DataFrames, so the same
report runs for one country or for every small area in a single job.

Layout:
  sources/    reading landed files and workbooks, catalog tables, manifests
  functions/  column-level helpers (name normalisation, guarded arithmetic)
  operators/  reusable cube operators (cells, slicing, pivots, change, model)
  plans/      reports composed from the operators
  streaming/  Structured Streaming versions of ingest and maintained reports
  jobs        one ``(spark, data_dir)`` entry point per report or check
"""

__version__ = "0.1.0"
