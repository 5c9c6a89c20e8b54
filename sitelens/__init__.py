"""sitelens: site analytics on Spark.

Cleans a tracker export of data-center sites, rolls census block counts up
to zones and finds their equal-area centroids, measures how many people live
within given distances of every site, shortlists sites, matches them to
satellite scenes, selects quality-checked before/after image chips and
publishes summaries, data-quality reports and GeoJSON.

Every stage is a DataFrame-to-DataFrame operator (``sitelens.operators``);
whole jobs that read and write tables live in ``sitelens.plans``.
"""

__version__ = "0.1.0"
