"""gradlens: Spark-native analytics over self-reported graduate-admission survey records.

The package turns crawled listing pages and JSON exports with drifting key names into one typed
``applicants`` table, loads it first-wins by result url, ingests worker pulls behind a text
watermark (as a batch job or from a task stream), and answers a catalogue of questions over it.

Layout:

* ``functions``  column expressions (cleaning, extraction, JSON truthiness, HTML cell text)
* ``sources``    readers for the table folder, JSON export elements and listing pages
* ``operators``  reusable DataFrame operators (filtered counts, first-wins dedupe, crawl cuts,
                 similarity join, connected components, sketches, watermark scan)
* ``plans``      the named jobs and questions, each a function of ``(spark, data_dir)``
* ``streaming``  Structured Streaming jobs over the task queue and the export stream
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
