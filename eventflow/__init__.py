"""eventflow: event-time and text analytics as Spark DataFrame operators.

The package turns a log of game, shop, sales and text events into windowed
counts, sessions, running totals, word counts and clean typed tables.  Every
operator is a plain function from DataFrame to DataFrame, so it works on
batch tables and, where noted, on Structured Streaming DataFrames.

Sub-packages:

- ``sources``: explicit schemas, table and stream readers, CSV line parsing.
- ``functions``: column expressions (tokenizer, labels, text formats, time).
- ``operators``: windows, sessions, ordered running aggregates, user hooks.
- ``plans``: the named jobs, each a function of (spark, base_dir).
- ``streaming``: checkpointed streaming jobs and sinks.
"""

__version__ = "0.1.0"
