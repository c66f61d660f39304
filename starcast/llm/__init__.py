"""Operators that turn a web crawl into training data for language models.

Each operator takes DataFrames and selects only the columns it needs, so extra input columns never
cause name collisions. ``starcast.llm.jobs`` runs the operators on a directory of tables. The rest of
the library does not depend on this package.

Hot keys are pre-aggregated before every shuffle. A join on a potentially skewed key is either salted,
or reads materialized tables and is not followed by a grouping on that key, so that adaptive query
execution can split the skewed partitions.
"""
