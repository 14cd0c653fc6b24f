"""starmart: a sales warehouse built from Spark DataFrame operators.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a
silver layer and modelled as a gold star schema (two hash-keyed dimensions
and a month-partitioned sales fact). Daily delta files are merged into the
stored fact incrementally, in batch or as a stream, and data-quality checks
run over every layer.

Subpackages:

- ``functions``: Column helpers (code maps, hash keys, integer dates).
- ``operators``: generic DataFrame transforms (cleansing, windows, joins,
  dimension keys, aggregates, quality checks, merges, sketches).
- ``sources``: readers and writers (extracts, CSV, delta files, tables).
- ``plans``: the warehouse models, reports, checks and jobs.
- ``streaming``: Structured Streaming jobs over the delta files.
"""

__version__ = "0.4.0"
