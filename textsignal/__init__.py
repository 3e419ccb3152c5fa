"""textsignal: score and label short texts on Spark, in tables and in streams.

The library reads texts from tables, landed files and message topics, gives
each text a class and a confidence under a model, and reports, publishes and
archives the results.  Every operator is a plain ``DataFrame -> DataFrame``
function, so the same code serves batch jobs and Structured Streaming.

Sub-packages:

* ``functions``  -- column expressions (blank checks, snippets, softmax,
  rounding, JSON encoding and decoding of messages).
* ``operators``  -- scoring with a lexicon or a Python model, tokenizing,
  dense row numbers and batches, reports, topic record hygiene.
* ``sources``    -- tables, landed CSV and JSON-lines files, topics, sinks.
* ``plans``      -- the named jobs over the posts, documents, topic and
  inbox data, each a function of ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs over topics and landed files.
"""

__version__ = "0.1.0"
