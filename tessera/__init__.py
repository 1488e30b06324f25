"""tessera: text statistics, sampling and viewing-log analytics as Spark DataFrame jobs.

The package is layered:

* ``tessera.functions`` -- Column expressions (tokenizing, time handling, report formatting,
  hashing) that stay inside Spark's generated code.
* ``tessera.sources`` -- readers and writers for text, delimited text and typed records.
* ``tessera.operators`` -- DataFrame-to-DataFrame building blocks (log parsing, counting,
  ranking, sampling, ordered gaps, statistics, histograms).
* ``tessera.plans`` -- the named analyses over the three input tables, and standalone jobs that
  run them from input paths to output paths.
* ``tessera.streaming`` -- incremental ingest and streaming aggregates over delivered log lines.
"""

__version__ = "0.1.0"
