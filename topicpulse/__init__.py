"""Topic-level content trends on Spark.

The package turns a website's landed analytics and search reports, its stored
page and query fact tables, and the CMS taxonomy into topic-level trend scores.
Every job is a DataFrame plan: facts stay sparse and distributed, only the topic
scheme and the day calendar are treated as small.

Layout:
    functions  column expressions (slugs, number parsing, tokens) and calendars
    sources    declared table schemas, landed-report readers, fact stores,
               panel snapshots and the chart export
    operators  the analytic building blocks (newest-wins facts, membership,
               weights, outliers, totals and shares, search attribution, panels)
    plans      end-to-end jobs: trend index, sync, refreshes, decomposition
    streaming  continuous ingest of landed report files
    jobs       one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
