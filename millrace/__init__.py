"""millrace: keyword rankings, retail rankings, paper similarity search and
matrix products as Spark DataFrame jobs.

Layout:

* ``sources``   readers and writers for the raw file formats (TSV titles, retail
  CSV lines, JSON paper arrays, staged ``§`` corpora, text matrices, query
  texts, result lines).
* ``functions`` column expressions shared by the jobs (tokenizers, text
  clean-up, money parsing and formatting).
* ``operators`` DataFrame-to-DataFrame transforms (counts, rankings, scores,
  similarity joins, matrix algebra).
* ``plans``     the named queries and whole jobs, each a function of a
  SparkSession and the folder holding the input tables.
* ``streaming`` incremental versions: file streams and keyed upsert tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
