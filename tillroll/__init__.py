"""tillroll: Spark jobs for retail invoice-line data.

The library profiles landed invoice lines, cleans them into a day-partitioned
fact table, and serves sales marts and reports over that table. Every job is
written against the DataFrame API so that Spark plans, partitions and
distributes the work; nothing is collected to the driver except small
control values such as per-file counts.

Subpackages:

* ``functions``  column expressions: missing-value tokens, number and time
  parsing, customer-number normalisation, calendar parts, rounding.
* ``sources``    readers and writers: the table folder, landed CSV files,
  workbook decoding, the fact-table warehouse.
* ``operators``  DataFrame -> DataFrame building blocks: cleaning, profiling,
  data-quality checks, master lists and marts.
* ``plans``      composed batch jobs: landing, loading, refreshing, marts.
* ``streaming``  Structured Streaming versions of ingestion and marts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
