"""metrum: measure the rhythm of large text collections with Spark.

Texts are cleaned and tokenized, every word's syllable stress is looked up
in a stress dictionary (unknown words can be guessed from their spelling),
and each file gets a stress sequence (silver) and a profile of metrical
feet (gold).  Around that core the package offers upload intake, pattern
search, distances and two-dimensional maps of the profiles, and
incremental processing of new batches.

Sub-packages:

* ``functions`` - Column expressions (cleaning, stress strings, titles).
* ``sources``   - readers and parsers of the input tables and files.
* ``operators`` - DataFrame -> DataFrame steps of the pipeline.
* ``plans``     - whole jobs that read, transform and write.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
