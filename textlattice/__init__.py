"""Text and citation analytics for wiki-style corpora on Apache Spark.

Operators are lazy ``DataFrame -> DataFrame`` functions built from Spark SQL
expressions (``textlattice.operators``); readers and writers live in
``textlattice.sources``; end-to-end jobs over a folder of tables in
``textlattice.plans``; streaming versions in ``textlattice.streaming``.
"""

__version__ = "0.1.0"
