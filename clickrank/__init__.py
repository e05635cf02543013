"""clickrank: click-log analytics and ad ranking on Apache Spark.

The library loads raw impression, display, ad and page tables, builds
dictionaries and tag lists, joins them into training tables, fits a
multinomial naive Bayes model held as a table (one row per ad), and ranks
each display's candidate ads, in batch or with Structured Streaming.

Subpackages:

* ``functions``  -- column expressions (geo paths, calendar, id lists, features)
* ``operators``  -- reusable DataFrame operators (numbering, sampling, model, ranking)
* ``sources``    -- table loading, CSV ingest and export, stored tables, model storage
* ``plans``      -- the jobs: feature tables, training, ranking and reports
* ``streaming``  -- Structured Streaming versions of ingest, training and ranking
"""

__version__ = "0.1.0"
